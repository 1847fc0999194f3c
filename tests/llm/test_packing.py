import os
import zlib
from pathlib import Path

import numpy as np
import pytest
import tokenizers

from tests.llm.corpora import (
    create_documents_df,
    drop_null_ids,
    make_edge_case_rows,
    generate_prose,
)
from tillwise.llm import bpe, packing


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.Tokenizer()


def unpack_token_ids(binary):
    return np.frombuffer(binary, "<u4").tolist()


def test_sorted_documents_are_concatenated_into_fixed_length_sequences(
    spark, tokenizer
):
    reference = tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_VOCABULARY))
    )
    rows = [
        (i, generate_prose(i, i * 7 % 90)) for i in range(60)
    ] + make_edge_case_rows()
    ids = {
        i: reference.encode(text or "", add_special_tokens=False).ids + [1]
        for i, text in rows
    }
    token_stream = [
        token
        for doc_id in sorted(i for i, _ in drop_null_ids(rows))
        for token in ids[doc_id]
    ]
    sorted_df = (
        create_documents_df(spark, rows)
        .repartitionByRange(5, "doc_id")
        .sortWithinPartitions("doc_id")
    )
    segments_df = packing.pack(sorted_df, tokenizer, 64)

    position = 0
    for segment in (
        packing.with_checksum(segments_df).orderBy("sequence_id", "offset").collect()
    ):
        assert (segment.sequence_id, segment.offset) == divmod(position, 64)
        assert 0 < segment.length <= 64 - segment.offset
        assert (
            unpack_token_ids(segment.ids)
            == ids[segment.doc_id][segment.start : segment.start + segment.length]
        )
        assert segment.doc_tokens == len(ids[segment.doc_id])
        assert segment.ids_crc32 == zlib.crc32(segment.ids)
        position += segment.length
    assert position == len(token_stream)

    sequences = sorted(packing.assemble_sequences(segments_df, 64).collect())
    assert [
        token
        for row in sequences
        for token in unpack_token_ids(row.ids)[: row.n_tokens]
    ] == token_stream


@pytest.mark.parametrize(
    "documents, expected", [(3, [1, 1, 1, 9, 9, 9, 9, 9]), (4, [1] * 4)]
)
def test_sequence_is_padded_unless_length_is_power_of_two(
    spark, tokenizer, documents, expected
):
    segments_df = packing.pack(
        create_documents_df(spark, [(i, None) for i in range(documents)], 6),
        tokenizer,
        8,
    )
    (sequence,) = packing.assemble_sequences(segments_df, 8, pad_id=9).collect()
    assert unpack_token_ids(sequence.ids) == expected
    assert [boundary.offset for boundary in sequence.boundaries] == list(
        range(documents)
    )


class CallCountingTokenizer:
    """Stub tokenizer that encodes each text as a single token equal to its current call count."""

    id_type, calls = np.dtype("<u2"), 0

    def encode(self, texts):
        self.calls += 1
        return np.full(len(texts), self.calls, self.id_type), np.arange(len(texts) + 1)


def test_worker_reuses_tokenizer_across_tasks(spark):
    one_row_per_task_df = spark.range(0, 200, numPartitions=200).selectExpr(
        "id AS doc_id", "'a' AS text"
    )
    segments = packing.pack(one_row_per_task_df, CallCountingTokenizer()).collect()
    assert max(unpack_token_ids(segment.ids)[0] for segment in segments) > 1


def test_empty_table(spark, tokenizer):
    assert packing.pack(create_documents_df(spark, []), tokenizer).collect() == []
