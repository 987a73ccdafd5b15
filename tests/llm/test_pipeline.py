import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    LONG_TEXT,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.rows import to_multiset, make_df


@pytest.fixture
def folder(spark, tmp_path):
    """Write the documents and labels tables and return their directory.

    Ids below 40 are toxic and contain a made-up insult. Ids from 200 on are exact duplicates,
    near-duplicates or edge cases.
    """
    rng = random.Random(0)
    texts = [generate_text(rng, 50) + " zorp" * (doc_id < 40) for doc_id in range(200)]
    texts += [
        texts[100],
        f"{texts[101]} more",
        f"{texts[101]} still more",
        None,
        "",
        LONG_TEXT,
    ]
    rows = [(n, text, None, [None, "a", "b"][n % 3]) for n, text in enumerate(texts)]
    docs = documents(spark, [*rows, rows[150], (None, "no id at all")])
    conflicting_names = (
        "score",
        "predicted",
        "kept",
        "component_id",
        "size",
        "copies",
        "start",
    )
    with_conflicting_columns(docs, *conflicting_names).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels = [(doc_id, int(doc_id < 40)) for doc_id in range(0, 200, 2)]
    make_df(spark, labels, "doc_id long, toxic int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    return str(tmp_path)


def test_each_stage_receives_output_of_previous_stage(spark, folder, monkeypatch):
    stage_inputs = {}

    def spy_on(name, stage):
        def run(spark, docs, sf_dir):
            stage_inputs[name] = (docs.columns, to_multiset(docs))
            return stage(spark, docs, sf_dir)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [spy_on(*s) for s in corpus_pipeline.STAGES]
    )
    packed = corpus_pipeline.run(spark, folder)

    columns, rows = stage_inputs["toxicity"]
    assert all(
        stage_columns == columns and set(stage_rows) <= set(rows)
        for stage_columns, stage_rows in stage_inputs.values()
    )
    raw, non_toxic, exact_deduped, near_deduped, mixed = (
        Counter(row[0] for row in stage_rows.elements())
        for _, stage_rows in stage_inputs.values()
    )
    assert raw - non_toxic == Counter(range(40))
    assert non_toxic - exact_deduped == Counter([100, 150, 203])
    assert exact_deduped - near_deduped == Counter([201, 202])
    assert (
        set(mixed) <= set(near_deduped)
        and set(mixed.values()) <= {1, 2}
        and mixed != near_deduped
    )
    assert Counter(row.doc_id for row in packed.filter("start = 0").collect()) == mixed


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, folder, name, stage):
    assert stage(spark, documents(spark, []), folder).collect() == [], name
