"""Tests that an operator's result for a text does not depend on how Spark batches the input."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings

from ledgerhouse.llm.decontamination import EditDistanceThreshold, BenchmarkIndex
from ledgerhouse.llm.language_id import LanguageBloomFilters
from ledgerhouse.llm.minhash import JaccardSimilarity
from ledgerhouse.llm.personal_data import redact
from ledgerhouse.llm.toxicity import ToxicityModel
from tests.llm.corpus import edge_case_texts, strings, property_test_settings

HALF_FULL_FILTERS = np.random.default_rng(0).integers(0, 4, (1, 2**20), np.uint8)
OPERATORS = {
    "language": LanguageBloomFilters.of(("one", "other"), HALF_FULL_FILTERS).predict,
    "sketch": JaccardSimilarity(bands=2).sketch,
    "redact": redact,
    "toxicity": lambda texts: ToxicityModel(
        {"the": 3.0, "endo*": 1.0}, -2.0, 0.1
    ).judge(texts, 0.2),
    "leaks": BenchmarkIndex(
        pa.table({"item_id": [1, 2], "text": ["the of", "a endoftext s"]}),
        EditDistanceThreshold(0.4, 1),
    ).search,
}


@pytest.mark.parametrize("name", OPERATORS)
@settings(property_test_settings, max_examples=60)
@given(edge_case_texts.filter(len))
@example(["", " ", "!", "the", "of", "", "a endoftext", "s", "1@", "a.b"])
def test_batched_results_match_unbatched_results(name, texts):
    unbatched = [OPERATORS[name](strings([text])).to_pylist()[0] for text in texts]
    assert OPERATORS[name](strings(["sliced off", *texts])[1:]).to_pylist() == unbatched
    assert (
        OPERATORS[name](strings(texts).cast(pa.large_string())).to_pylist() == unbatched
    )
