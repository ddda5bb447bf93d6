"""Train a hashed maximum-entropy language model on a corpus and score its documents.

    P(word | history) = P(class | history) * P(unit | class, history) * P(word | unit)

Each frequent word has its own *unit*, while rare words are grouped into units by suffix. The first
two factors are fixed-size softmaxes over hashed n-gram and skip-gram features. The last uses exact
word counts, which grow with the corpus and are kept in a Spark table.
"""

from pairloom.llm.language_model.network import Architecture
from pairloom.llm.language_model.scoring import score_documents
from pairloom.llm.language_model.training import LanguageModel, train_language_model

__all__ = ["Architecture", "LanguageModel", "score_documents", "train_language_model"]
