import io
import random
import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer, models, pre_tokenizers

from filmloom.llm import queries, tokens
from filmloom.llm.packing import pack_documents
from filmloom.llm.seekable import FrameReader, FrameWriter
from filmloom.llm.token_files import read_token_files, write_token_files
from filmloom.llm.tokens import DocumentEncoder, resolve_tokenizer_path
from tests.llm.support import EDGE_CASE_TEXTS, documents, random_text
from tests.support import frame, rows, table, values

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"


def reference_token_ids(path, texts, end_id):
    tokenizer = Tokenizer.from_file(path)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [end_id]
        for text in texts
    ]


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def run_encoding(spark, path, texts):
    batch = pa.record_batch({"doc_id": range(len(texts)), "text": texts})
    batches = [batch[start : start + 50] for start in range(0, len(texts), 50)]
    blocks = DocumentEncoder(spark, path, 1).encode(batches)
    return [
        doc_tokens.tolist()
        for _, sizes, ids in blocks
        for doc_tokens in np.split(ids, sizes.cumsum()[:-1])
    ]


def expected_stored_rows(input_rows, path, end_id=2):
    input_rows, start = sorted(input_rows, key=lambda row: (row[0], row[1] or "")), 0
    for (doc_id, _), ids in zip(
        input_rows, reference_token_ids(path, [text for _, text in input_rows], end_id)
    ):
        yield doc_id, start, len(ids), packed(ids)
        start += len(ids)


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_per_word_encoding_matches_full_text_encoding(spark, monkeypatch, name):
    monkeypatch.setattr(tokens, "_MEMO_BYTES", 5_000)
    rng = random.Random(10)
    whitespace = " \n\t\x1c\x85\u00a0\u1680\u2003\u2028\u3000"
    parts = [*whitespace, *"    .1éΣİ\u0301’😀漢", "the", "'s", "'", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(3000)]
    path = resolve_tokenizer_path(name)
    assert run_encoding(spark, path, texts) == reference_token_ids(path, texts, 1)


def test_falls_back_to_full_text_encoding_when_tokens_contain_spaces(spark, tmp_path):
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "a b": 2, "c": 3}, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.Split(",", "removed")
    tokenizer.save(path := str(tmp_path / "phrases.json"))
    assert run_encoding(spark, path, ["a b,c", "", "a"]) == [[2, 3, 1], [1], [0, 1]]


def test_packing_splits_documents_into_power_of_two_sequences(scattered):
    texts = EDGE_CASE_TEXTS + [" a" * count for count in (14, 15, 16, 42)]
    input_rows = [*enumerate(texts), (12, texts[12])]
    docs = documents(scattered, [*input_rows, (None, "no id")])
    sequences = rows(
        pack_documents(
            docs, resolve_tokenizer_path(BYTES), 1, max_length=16, batch_tokens=32
        )
    )

    expected = []
    for (doc_id, _), ids in zip(
        input_rows,
        reference_token_ids(resolve_tokenizer_path(BYTES), [*texts, texts[12]], 1),
    ):
        start = 0
        for length in [16] * (len(ids) // 16) + [
            n for n in (8, 4, 2, 1) if len(ids) & n
        ]:
            expected.append(
                (doc_id, start, length, len(ids), packed(ids[start : start + length]))
            )
            start += length
    assert sorted(tuple(sequence.values())[2:] for sequence in sequences) == sorted(
        expected
    )

    sequences.sort(key=lambda sequence: sequence["sequence_id"])
    lengths = [sequence["length"] for sequence in sequences]
    assert [sequence["sequence_id"] for sequence in sequences] == list(
        range(len(sequences))
    )
    assert lengths == sorted(lengths, reverse=True)
    expected_batches = [
        (n - lengths.index(length)) * length // 32 for n, length in enumerate(lengths)
    ]
    assert [sequence["batch"] for sequence in sequences] == expected_batches


def test_packing_handles_empty_input_and_rejects_invalid_max_length(spark):
    assert (
        rows(pack_documents(documents(spark, []), resolve_tokenizer_path(BYTES), 1))
        == []
    )
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(
            documents(spark, []), resolve_tokenizer_path(BYTES), 1, max_length=1000
        )


def test_packing_query_covers_each_token_exactly_once(spark, tiny_dir):
    texts = {row["doc_id"]: row["text"] for row in table(tiny_dir, "documents")}
    ids = dict(
        zip(
            texts, reference_token_ids(resolve_tokenizer_path(BYTES), texts.values(), 1)
        )
    )
    packed_counts = dict.fromkeys(texts, 0)
    for doc_id, start, length, crc, total, _, offset, _ in values(
        queries.packed_sequences(spark, tiny_dir)
    ):
        assert (start, total, offset) == (packed_counts[doc_id], len(ids[doc_id]), 0)
        assert length.bit_count() == 1 and length <= 2048
        assert crc == zlib.crc32(packed(ids[doc_id][start : start + length]))
        packed_counts[doc_id] += length
    assert packed_counts == {
        doc_id: len(doc_tokens) for doc_id, doc_tokens in ids.items()
    }


@pytest.mark.parametrize("end_id", [2, 100_000])
def test_token_files_round_trip_all_documents_in_order(scattered, tmp_path, end_id):
    rng = random.Random(11)
    output_dir = f"{tmp_path}/a folder é"
    texts = EDGE_CASE_TEXTS + [random_text(rng, rng.randrange(50)) for _ in range(60)]
    input_rows = [
        *zip(rng.sample(range(-99, 99), len(texts)), texts),
        (200, "b"),
        (200, "a"),
        (200, "a"),
    ]
    docs = documents(scattered, [*input_rows, (None, "no id")])
    manifest = write_token_files(
        docs, output_dir, resolve_tokenizer_path(WORDS), end_id, shard_tokens=200
    )
    assert manifest.count() > 8
    expected = list(
        expected_stored_rows(input_rows, resolve_tokenizer_path(WORDS), end_id)
    )
    assert values(read_token_files(scattered, output_dir)) == expected
    with pytest.raises(FileExistsError):
        write_token_files(docs, output_dir, resolve_tokenizer_path(WORDS), end_id)


def test_reads_only_requested_frames_and_detects_corruption(spark, target):
    input_rows = [(n, random_text(random.Random(n), 40)) for n in range(5)]
    manifest = write_token_files(
        documents(spark, input_rows), target, resolve_tokenizer_path(WORDS), 2
    )
    shard = Path(target, min(values(manifest, "file")))
    # Simulate a corrupt byte in the first document and an orphaned file from a failed task attempt.
    content = bytearray(shard.read_bytes())
    content[30] ^= 0xFF
    shard.write_bytes(content)
    shard.with_name("0000000-00000-lost.zst").write_bytes(content[:40])

    requested_ids_df = frame(spark, "doc_id long", [(3,), (1,), (3,), (77,), (None,)])
    expected = list(expected_stored_rows(input_rows, resolve_tokenizer_path(WORDS)))
    assert values(read_token_files(spark, target, requested_ids_df)) == [
        expected[1],
        expected[3],
    ]
    with pytest.raises(PythonException, match="frame 0 fails its checksum"):
        read_token_files(spark, target).collect()


def test_seekable_file_is_valid_zstandard_and_rejected_when_truncated():
    contents = [b"first" * 100, b"", b"third"]
    sink = pa.BufferOutputStream()
    writer = FrameWriter(sink, level=3)
    for content in contents:
        writer.write(content)
    writer.finish()
    compressed = sink.getvalue().to_pybytes()
    zstd_reader = zstandard.ZstdDecompressor().stream_reader(
        io.BytesIO(compressed), read_across_frames=True
    )
    assert zstd_reader.read() == b"".join(contents)
    assert compressed[-9:] == bytes.fromhex("03000000 80 b1ea928f")
    reader = FrameReader(pa.BufferReader(compressed), "file")
    assert [reader.read(index) for index in range(len(reader))] == contents
    for truncated in (compressed[:-1], compressed[1:], b""):
        with pytest.raises(ValueError, match="damaged"):
            FrameReader(pa.BufferReader(truncated), "file")


def test_empty_dataset_round_trips(spark, target):
    write_token_files(documents(spark, []), target, resolve_tokenizer_path(WORDS), 2)
    assert rows(read_token_files(spark, target)) == []


def test_stored_tokens_query_matches_reference(spark, tiny_dir):
    input_rows = [(row["doc_id"], row["text"]) for row in table(tiny_dir, "documents")]
    expected = [
        (*metadata, zlib.crc32(ids))
        for *metadata, ids in expected_stored_rows(
            input_rows, resolve_tokenizer_path(WORDS)
        )
    ]
    assert values(queries.stored_tokens(spark, tiny_dir)) == expected
