import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from riskframe.llm.documents import tokenizer_path
from riskframe.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    UNIGRAM,
    UNKNOWN,
    PieceModel,
)
from riskframe.llm.queries import SENTENCEPIECE_MODEL_FILE
from riskframe.llm.sentence_pieces import (
    PROBE_TEXTS,
    PieceCodec,
    decode_documents,
    encode_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    row_multiset,
    documents,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    " ",
    "  ",
    " " * 15,
    "▁",
    "\n",
    "the",
    "ing",
    "a",
    "<s>",
    "<0x0A>",
    "é",
    "Á",
    "日",
    "🧬",
    "1",
]


@pytest.fixture(scope="module")
def path():
    return tokenizer_path(SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def codec(path):
    return PieceCodec.load(path)


@pytest.fixture(scope="module")
def original(path):
    return SentencePieceProcessor(model_file=path)


def encode_protobuf_field(field_number, value):
    """Encode a bytes, float or integer field in protobuf wire format."""

    def encode_varint(n):
        return (
            bytes([n]) if n < 128 else bytes([n % 128 + 128]) + encode_varint(n // 128)
        )

    if isinstance(value, bytes):
        return encode_varint(8 * field_number + 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(8 * field_number + 5) + struct.pack("<f", value)
    return encode_varint(8 * field_number) + encode_varint(value)


def build_tiny_model(algorithm, byte_fallback, normalises):
    """Build a small synthetic SentencePiece model as a serialized protobuf.

    With normalization enabled, the second normalizer field is merged into the first, which holds the character map.
    """
    vocab = [
        "▁",
        *"abehinrt<>s",
        "th",
        "he",
        "in",
        "▁t",
        "▁a",
        "the",
        "▁the",
        "ther",
        "er",
        "re",
    ]
    rng = random.Random(0)
    pieces = [("<unk>", 0.0, UNKNOWN), ("<s>", 0.0, CONTROL), ("</s>", 0.0, CONTROL)]
    pieces += [(f"<0x{byte:02X}>", 0.0, BYTE) for byte in range(256 * byte_fallback)]
    pieces += [(text, -rng.uniform(2, 9), NORMAL) for text in vocab]
    entries = [
        encode_protobuf_field(1, text.encode())
        + encode_protobuf_field(2, score)
        + encode_protobuf_field(3, piece_type)
        for text, score, piece_type in pieces
    ]
    model_proto = b"".join(encode_protobuf_field(1, entry) for entry in entries)
    if normalises:
        model_proto += SentencePieceNormalizer(
            rule_name="nmt_nfkc"
        ).serialized_model_proto()
    whitespace_options = (
        encode_protobuf_field(3, 1)
        + encode_protobuf_field(4, int(normalises))
        + encode_protobuf_field(5, 1)
    )
    return (
        model_proto
        + encode_protobuf_field(
            2,
            encode_protobuf_field(3, algorithm)
            + encode_protobuf_field(35, int(byte_fallback)),
        )
        + encode_protobuf_field(3, whitespace_options)
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
            "".join
        ),
        max_size=5,
    )
)
def test_batch_encode_and_decode_match_sentencepiece(codec, original, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [original.encode(text) for text in texts]
    assert codec.decode(ids) == [text.replace("▁", " ") for text in texts]


def test_decoding_arbitrary_ids_matches_sentencepiece(codec, original):
    rng = random.Random(1)
    candidate_ids = [0, 35, 259, 28705, *range(120, 300), *range(1000, 1100)]
    sequences = [
        [1] * rng.randint(0, 1) + rng.choices(candidate_ids, k=rng.randint(1, 6))
        for _ in range(3000)
    ]
    assert codec.decode(pa.array(sequences)) == [
        original.decode(ids) for ids in sequences
    ]
    assert codec.decode(pa.array([None, [], [272, None], [-1], [32_000]])) == [
        None,
        "",
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("algorithm", [UNIGRAM, BPE])
@pytest.mark.parametrize(
    "byte_fallback, normalises", [(True, True), (True, False), (False, True)]
)
def test_model_variants_match_sentencepiece(
    tmp_path, algorithm, byte_fallback, normalises
):
    (tmp_path / "tiny.model").write_bytes(
        model_proto := build_tiny_model(algorithm, byte_fallback, normalises)
    )
    codec = PieceCodec.load(tmp_path / "tiny.model")
    original = SentencePieceProcessor(model_proto=model_proto)
    rng = random.Random(2)
    texts = [
        *PROBE_TEXTS,
        *(
            "".join(rng.choices("thein ar  \tｔé", k=rng.randint(0, 30)))
            for _ in range(500)
        ),
    ]
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [original.encode(text) for text in texts]
    assert codec.decode(ids) == [
        original.decode(sequence) if sequence else "" for sequence in ids.to_pylist()
    ]


def test_parse_rejects_corrupt_and_unsupported_models():
    valid_proto = build_tiny_model(BPE, True, False)
    for invalid_proto in (
        b"",
        valid_proto[:-3],
        b"\xff" * 20,
        valid_proto + encode_protobuf_field(2, encode_protobuf_field(3, 4)),
    ):
        with pytest.raises(ValueError):
            PieceModel.parse(invalid_proto)


def test_load_rejects_model_that_fails_parity_check(path, monkeypatch):
    monkeypatch.setattr(
        PieceCodec, "has_parity", lambda self, text, ids: "<s>" not in text
    )
    with pytest.raises(ValueError, match="<s>"):
        PieceCodec.load(path)


def test_documents_round_trip_without_truncation(spark, path, original):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "same"),
        (20, "same"),
        (20, "same"),
        (21, generate_text(1, 900_000)),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "Token_Ids")
    encoded_df = encode_documents(docs, path, audit_every=1)
    assert encoded_df.columns == [
        *docs.columns[:-1],
        "token_ids",
        "n_tokens",
        "round_trips",
        "has_parity",
    ]
    expected = [
        (doc_id, text or "", len(original.encode(text or "")), True, True)
        for doc_id, text in rows
    ]
    decoded_df = decode_documents(encoded_df, path)
    assert row_multiset(
        decoded_df.select("doc_id", "text", "n_tokens", "round_trips", "has_parity")
    ) == row_multiset(expected)


def test_every_text_is_audited_by_default(spark, path):
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, *(generate_text(seed, 20) for seed in range(40))])
    )
    assert [
        row.has_parity
        for row in encode_documents(documents(spark, rows), path).collect()
    ] == [True] * len(rows)


def test_literal_whitespace_marker_fails_round_trip_and_empty_input_returns_no_rows(
    spark, path
):
    assert (
        encode_documents(documents(spark, [(1, "a▁b")]), path).first().round_trips
        is False
    )
    assert (
        decode_documents(encode_documents(documents(spark, []), path), path).collect()
        == []
    )


@pytest.mark.parametrize(
    "kind", [None, (BPE, True, False), (BPE, False, True), (UNIGRAM, True, True)]
)
def test_batch_audit_accepts_only_ids_matching_full_text_encoding(
    codec, original, kind
):
    if kind:
        codec, original = PieceCodec(
            model_proto := build_tiny_model(*kind)
        ), SentencePieceProcessor(model_proto=model_proto)
    rng = random.Random(3)
    ids_type = pa.list_(pa.int32())
    texts = [
        *PROBE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=rng.randint(0, 30))) for _ in range(2000)),
    ]
    ids = [original.encode(text) for text in texts]
    assert codec.audit(pa.array(texts), pa.array(ids, ids_type)) == [True] * len(texts)
    for sequence in filter(None, ids):
        sequence[rng.randrange(len(sequence))] += 1
    assert codec.audit(pa.array(texts), pa.array(ids, ids_type)) == [
        not sequence for sequence in ids
    ]
    assert codec.audit(pa.array([], pa.string()), pa.array([], ids_type)) == []


def test_audit_caches_repeated_word_encodings(path, monkeypatch):
    codec = PieceCodec.load(path)
    texts = pa.array(["one two one", "two one two"])
    encode_calls = []
    original_encode = SentencePieceProcessor.encode

    def spy_encode(self, words, **kwargs):
        encode_calls.append(words)
        return original_encode(self, words, **kwargs)

    monkeypatch.setattr(SentencePieceProcessor, "encode", spy_encode)
    assert codec.audit(texts, codec.encode(texts)) == [True, True]
    next_batch = pa.array(["two three"])
    monkeypatch.setattr("riskframe.llm.sentence_pieces._CACHE_BYTES", 0)
    for _ in range(2):
        assert codec.audit(next_batch, codec.encode(next_batch)) == [True]
    assert encode_calls == [["▁one", "▁two"], ["▁three"], ["▁two", "▁three"]]
