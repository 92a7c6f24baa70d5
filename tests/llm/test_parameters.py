"""Test that parameters that can only produce a wrong or empty result are rejected before any work starts."""

import pytest

from lidowatch.llm.decontamination import find_benchmark_matches
from lidowatch.llm.jaccard import find_near_duplicate_groups
from lidowatch.llm.language import fit_language_model
from lidowatch.llm.mixing import DataMixture
from lidowatch.llm.quality import fit_quality_model
from lidowatch.llm.toxicity import ToxicityChain, drop_toxic
from tests.llm.building import make_corpus

CHAIN = ToxicityChain(["toxic"], links=[])


@pytest.mark.parametrize(
    ("parameter", "call"),
    [
        (
            "window",
            lambda docs: find_benchmark_matches(docs, docs, stage=None, window=0),
        ),
        ("slop", lambda docs: find_benchmark_matches(docs, docs, stage=None, slop=-1)),
        ("window", lambda docs: fit_language_model(docs, window=4)),
        ("chunk", lambda docs: fit_quality_model(docs, docs, chunk=8)),
        ("reject", lambda docs: drop_toxic(docs, CHAIN, reject=[])),
        ("reject", lambda docs: drop_toxic(docs, CHAIN, reject=["threat"])),
        ("percent", lambda docs: find_near_duplicate_groups(docs, percent=0)),
        ("max_epochs", lambda docs: DataMixture(docs, docs, max_epochs=0)),
    ],
)
def test_invalid_parameter_raises_value_error(spark, parameter, call):
    with pytest.raises(ValueError, match=parameter):
        call(make_corpus(spark, ["ta ne ri"]))
