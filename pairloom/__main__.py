from pairloom.cli import main

main()
