import random

import pytest

from tests.conftest import odd_dir, small_dir, spark

__all__ = ["spark", "small_dir", "odd_dir"]

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up documents: random words, near and exact copies, null and empty texts, repeated rows and ids."""
    random.seed(3)
    vocabulary = ["".join(random.choices("abcdeéßñ", k=5)) for _ in range(400)]
    texts = [" ".join(random.choices(vocabulary, k=random.choice([1, 2, 40, 300]))) for _ in range(60)]
    texts += [texts[5], texts[5], texts[7] + " more", None, None, "", "  \n\t", "Ä b", " x " * 5000]
    rows = [(i, t, random.choice(["en", "de", None]), "s", len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[3], (4, "another text under a known id", "en", None, None), (None, texts[5], None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
