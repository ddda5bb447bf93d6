"""Default word lists for the quality rules."""

# Common function words that are expected in any natural-language prose.
STOP_WORDS = {
    "en": "a an and are as at be but by for from had has have he i in is it not of on or she that"
    " the they this to was we were which with you",
    "de": "als auch auf das dem den der des die ein eine er es für im in ist mit nicht sich sie"
    " und von zu",
    "es": "a al como con de del el en es la las lo los no para por que se su un una y",
    "fr": "à au avec ce dans de des du en est et il la le les ne par pas pour que qui sur un une",
}

# Common English insults and obscenities.
ABUSIVE_WORDS = (
    "asshole bastard bitch clown cretin disgusting dumb dumbass fool fuck fucking idiot idiots"
    " imbecile jerk loser losers moron morons pathetic scum scumbag shit stupid trash worthless"
)
