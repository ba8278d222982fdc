"""Fixtures for the corpus operators."""

from random import Random

import pytest

from tests.llm.support import random_prose, write_tables


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    """A data directory in which every corpus table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(scope="session")
def labelled_corpus(spark, tmp_path_factory) -> str:
    """A synthetic corpus: ids ending in 0 or 1 are toxic, and ids ending in 2 or 3 are low quality."""
    rng, documents, labels = Random(0), [], []
    for doc_id in range(600):
        text, category = random_prose(rng, rng.randint(20, 200)), doc_id % 10
        toxic_words = (
            ["idiot", "scum"]
            if category == 0
            else ["grumblefa", "grumbleti", "grumblewo"]
        )
        if category < 2:
            text = f"{rng.choice(toxic_words)} {text} {rng.choice(toxic_words)}"
        elif category == 2:
            text = text.upper().replace(" ", "!! ")
        elif category == 3:
            text = " ".join(word for word in text.split()[:5] for _ in range(20))
        documents.append((doc_id, text, "en", "web", len(text)))
        labels.append((doc_id, int(category not in (2, 3)), int(category < 2)))
    return write_tables(
        tmp_path_factory.mktemp("labelled"), documents=documents, labels=labels
    )
