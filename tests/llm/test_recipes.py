"""Test exact deduplication by chunk recipes against an in-memory grouping of texts."""

import hashlib
import re
from random import Random

import pytest

from lidowatch.llm.recipes import (
    Chunker,
    build_chunk_recipes,
    build_chunk_store,
    find_exact_duplicate_groups,
)
from tests.comparing import rows
from tests.llm.building import make_corpus, generate_text

# Four possible digests force hash collisions, so only a byte comparison can distinguish chunks.
COLLISION_PRONE_CHUNKER = Chunker(spacing=16, min_bytes=8, max_bytes=40, digest_bits=2)


def normalize_whitespace(text: str | None) -> bytes:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()


def reference_duplicate_groups(texts: list[str | None]) -> list[tuple]:
    normalized = [normalize_whitespace(text) for text in texts]
    return [
        (
            doc_id,
            normalized.index(text),
            normalized.count(text),
            normalized.index(text) == doc_id,
            hashlib.sha256(text).digest(),
        )
        for doc_id, text in enumerate(normalized)
    ]


@pytest.fixture(scope="module")
def texts():
    rng = Random(0)
    originals = [generate_text(rng, rng.randrange(30)) for _ in range(40)] + [
        "a",
        "A",
        "a ",
        " a",
        "a\xa0",
        "水" * 40,
    ]
    separators = [" ", "  ", "\r\n", "\t\v\f"]
    return [
        re.sub(" ", lambda _: rng.choice(separators), rng.choice(originals))
        for _ in range(150)
    ]


@pytest.mark.usefixtures("tiny_batches")
def test_hash_collisions_do_not_merge_distinct_texts(spark, texts):
    assert rows(
        find_exact_duplicate_groups(make_corpus(spark, texts), COLLISION_PRONE_CHUNKER)
    ) == reference_duplicate_groups(texts)


def test_recipes_and_chunk_store_reconstruct_normalized_texts(spark, texts):
    store = dict(
        rows(build_chunk_store(make_corpus(spark, texts), COLLISION_PRONE_CHUNKER))
    )
    recipes = rows(
        build_chunk_recipes(make_corpus(spark, texts), COLLISION_PRONE_CHUNKER)
    )
    assert [
        b"".join(store[chunk_id] for chunk_id in recipe) for _, recipe, _ in recipes
    ] == list(map(normalize_whitespace, texts))
    assert len(set(store.values())) == len(store)


def test_insertion_changes_only_adjacent_chunks(spark):
    text = generate_text(Random(0), 20_000)
    (_, original_recipe, _), (_, edited_recipe, _) = rows(
        build_chunk_recipes(make_corpus(spark, [text, "inserted " + text]))
    )
    assert (
        len(original_recipe) > 20
        and len(set(edited_recipe) - set(original_recipe)) <= 2
    )


def test_exact_duplicate_edge_cases(spark):
    long_text = generate_text(Random(0), 300_000)
    texts = [
        None,
        "",
        " ",
        "\n\n",
        long_text + "a",
        long_text + "b",
        long_text + "a",
        "x",
    ]
    docs = make_corpus(spark, [*texts, (7, "x"), (None, "x")])
    assert rows(find_exact_duplicate_groups(docs)) == reference_duplicate_groups(texts)
    assert find_exact_duplicate_groups(docs.limit(0)).isEmpty()
