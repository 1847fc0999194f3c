import corpus_pipeline
import pyarrow.parquet as pq

from tests.llm.corpora import (
    generate_low_quality_text,
    make_edge_case_rows,
    generate_prose,
    collect_sorted_rows,
    table,
)
from tillwise.sources.tables import Table


def run(spark, data_dir, rows):
    pq.write_table(table(rows, clashing=True), data_dir / "documents.parquet")
    return corpus_pipeline.run(spark, str(data_dir), str(data_dir / "out"))


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean = [(i, generate_prose(i, 800)) for i in range(60)]
    # The password is a dummy value for this test.
    text_with_secret = generate_prose("leaky", 60) + " password = 'made-up-value' stays"
    dirty = list(
        enumerate(
            [
                generate_low_quality_text(1, "symbols"),
                clean[1][1],
                clean[2][1] + " x",
                text_with_secret,
            ],
            100,
        )
    )
    segments_df = run(spark, tmp_path, clean + dirty + make_edge_case_rows())

    input_df = spark.read.parquet(str(tmp_path / "documents.parquet"))
    expected_ids = [*range(60), 101, 102, 103, 9999, 9999, -(2**63), 2**63 - 1]
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [[], [1, 9999], [102], []]
    ):
        stage_df = Table(spark, str(tmp_path / "out" / name)).read()
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert stage_df.dtypes == input_df.dtypes
        assert sorted(row.doc_id for row in stage_df.collect()) == sorted(expected_ids)
    redacted = dict(collect_sorted_rows(stage_df, "doc_id", "text"))
    assert redacted[103] == text_with_secret.replace("made-up-value", "[REDACTED]")
    assert redacted[0] == clean[0][1]
    assert sorted(
        row.doc_id for row in segments_df.filter("start = 0").collect()
    ) == sorted(expected_ids)


def test_empty_table(spark, tmp_path):
    assert run(spark, tmp_path, []).collect() == []
