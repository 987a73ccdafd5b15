"""The ready-made jobs on the sample tables."""

import hashlib
import zlib
from collections import Counter

import duckdb
import pytest

from tallyway.definitions import load_definition
from tallyway.llm import queries
from tests.queries.outcome import Outcome


@pytest.fixture
def run(spark, data_dir):
    with duckdb.connect(config={"threads": 2}) as connection:

        def outcome_of(query, sample="sf0.01") -> Outcome:
            for table in ("documents", "labels"):
                connection.sql(
                    f"CREATE VIEW {table} AS FROM '{data_dir / sample / table}.parquet'"
                )
            connection.register(
                "result", query(spark, str(data_dir / sample)).toArrow()
            )
            outcome = Outcome(query.__name__, connection)
            ids = "SELECT DISTINCT doc_id FROM"
            outcome.assert_same(f"{ids} result", f"{ids} documents")
            return outcome

        yield outcome_of


def assert_holdout_fold(outcome, fold, folds):
    for doc_id, held_out in outcome.rows("SELECT doc_id, held_out FROM result"):
        assert held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)


@pytest.mark.parametrize("query", [queries.exact_copies, queries.near_copy_components])
def test_copies_equal_their_definition(run, query):
    run(query).assert_same("FROM result", load_definition(query.__name__))


def test_held_out_languages_are_right(run):
    outcome = run(queries.document_languages)
    assert_holdout_fold(outcome, 1, 3)
    judged = "FROM result JOIN documents USING (doc_id) WHERE held_out"
    assert outcome.value(f"SELECT avg(CAST(lang = lang_pred AS INT)) {judged}") > 0.98


def test_the_class_model_beats_unigrams_on_held_out_documents(run):
    outcome = run(queries.class_model_scores)
    assert_holdout_fold(outcome, 1, 5)
    outcome.assert_all(
        "train_tokens = (SELECT sum(n_tokens) FROM result WHERE NOT held_out)"
    )
    outcome.assert_all("held_out OR n_known = n_tokens")
    assert (
        outcome.value("SELECT sum(score - base_score) FROM result WHERE held_out") > 0
    )


def test_shards_carry_sizes_and_checksums(run):
    outcome = run(queries.stratified_shards)
    sizes = [
        size for (size,) in outcome.rows("SELECT count(*) FROM result GROUP BY shard")
    ]
    assert len(sizes) == 16 and max(sizes) - min(sizes) <= 1
    joined = "SELECT text, size, text_crc32 FROM result JOIN documents USING (doc_id)"
    for text, size, checksum in outcome.rows(joined):
        assert (size, checksum) == (len(text.encode()) + 1, zlib.crc32(text.encode()))


def test_the_mix_holds_one_and_a_half_times_the_words(run):
    outcome = run(queries.source_mix)
    outcome.assert_all("taken IN (0, size, 2 * size)")
    sources = outcome.rows(
        "SELECT source_size, target, sum(size), sum(taken)"
        " FROM result JOIN documents USING (doc_id) GROUP BY source, source_size, target"
    )
    stated, targets, sizes, taken = zip(*sources)
    assert stated == sizes and sum(targets) == pytest.approx(1.5 * sum(sizes))
    assert taken == pytest.approx(targets, rel=0.05)


def test_spans_are_counted_and_digested(run):
    rows = run(queries.personal_data_spans).rows("FROM result")
    for _, *counts, digest, spans in rows:
        kinds = Counter(span.split(":")[0] for span in spans.split(","))
        assert counts == [kinds[kind] for kind in ("email", "ip", "card", "phone")]
        assert digest == hashlib.sha256(spans.encode()).hexdigest()
    assert any(spans for *_, spans in rows)


def test_pieces_fill_their_documents_and_sequences_without_gaps(run):
    outcome = run(queries.packed_sequences)
    wholes = {"doc_id": ("start", "doc_tokens"), "sequence_id": ('"offset"', 2048)}
    for whole, (at, size) in wholes.items():
        so_far = f"sum(length) OVER (PARTITION BY {whole} ORDER BY {at})"
        outcome.assert_none(
            f"FROM result QUALIFY {at} + length != {so_far} OR {so_far} > {size}"
        )
    mean_load = outcome.value(
        "SELECT sum(length) / count(DISTINCT sequence_id) FROM result"
    )
    assert mean_load > 0.98 * 2048
