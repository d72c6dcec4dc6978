"""Token ids against the tokenizer libraries themselves, rollups against recounts, and files against exact round trips."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelrank.llm import bpe, pieces, sequences, token_counts
from reelrank.llm.parts import read_vocabulary

ODD = [None, "", " ", "\n", "a", " a", "a  b   c \n\n d ", "it's 3rd² é漢字\xa0  x\x1cy\x00", "▁a▁ b", "<|endoftext|> a <s> <0x0A>", "🙂" * 5, "x " * 9000, "=" * 3000]


def odd_texts(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    chars = " \n\t\r\x0b\xa0　\x85cab'sreothn1²é漢🙂.,!_▁"
    return ["".join(rng.choice(chars) for _ in range(rng.randint(0, 40))) for _ in range(n)]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def model():
    return read_vocabulary("piece_bpe_32k.model")


def test_encoders_give_the_libraries_ids(vocabulary, model):
    texts = odd_texts(4000, 1) + [t for t in ODD if t is not None]
    for encoder in (bpe.encoder(vocabulary), pieces.encoder(model)):
        for _ in range(2):  # new parts, then known ones
            assert [i.tolist() for i in encoder(pa.array(texts))] == [i.tolist() for i in encoder.plain(texts)]
        assert [len(i) for i in encoder(pa.array([None, ""]))] == [0, 0]


def test_chunks_of_long_texts_give_the_same_pieces(spark, model, data_root):
    long = ["".join(odd_texts(40, 2)), "a" * 700, "the cat sat on the mat. " * 40, " " * 300]
    long += [r.text for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("text").limit(6).collect()]
    docs = spark.createDataFrame([(i % 7, t, "x") for i, t in enumerate(ODD + long + long[:2])], "doc_id int, text string, of string")
    got = pieces.encode(docs, model, long_chars=100, chunk_chars=64)
    assert got.columns == [*docs.columns, "pieces"]
    expected = sorted((t or "", pieces.encoder(model).library.encode(t or "")) for t in ODD + long + long[:2])
    rows = got.withColumn("back", pieces.decode_column("pieces", model)).collect()
    assert sorted((r.text or "", r.pieces) for r in rows) == expected
    assert all(r.back == (r.text or "").replace("▁", " ") for r in rows)
    assert pieces.encode(docs.limit(0), model).count() == 0


def test_texts_are_decoded_together_as_the_library_does(model):
    encoder = pieces.PieceEncoder(model)
    library, rng = encoder.library, random.Random(5)
    own_bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in "é😀\n".encode()]
    anything = [[rng.choice([rng.randrange(library.get_piece_size()), rng.randrange(3), library.piece_to_id("▁"), *own_bytes])
                 for _ in range(rng.randrange(6))] + own_bytes * rng.randrange(2) for _ in range(5000)]
    got = encoder.decoded(pa.array([None, *anything], pa.list_(pa.int32()))).to_pylist()
    assert got == ["", *(library.decode(ids) if ids else "" for ids in anything)]

    texts = [t for t in odd_texts(500, 6) if "▁" not in t]
    ids = pa.array(map(library.encode, texts), pa.list_(pa.int32()))
    encoder.library = None  # whole texts do not need it
    assert encoder.decoded(ids).to_pylist() == texts


def test_sequence_files_round_trip(spark, vocabulary, tmp_path, monkeypatch):
    monkeypatch.setattr(sequences, "BATCH_SEQUENCES", 2)
    texts = ODD + odd_texts(60, 3)
    docs = spark.createDataFrame([(i // 2 * 3 if i else None, t, "q") for i, t in enumerate(texts)], "doc_id long, text string, file string")
    index = sequences.write_sequences(docs.repartition(5), str(tmp_path / "out"), vocabulary, length=16).orderBy("start").collect()
    encode = bpe.encoder(vocabulary).plain
    expected = sorted((-1 if i is None else i, [*encode([t or ""])[0].tolist(), 0]) for i, t, _ in docs.collect())
    found, start = [], 0
    for row in index:
        ids = np.concatenate(list(sequences.SequenceFile(str(tmp_path / "out"), row.file).ids(row.place, row.n_tokens)))
        found.append((-1 if row.doc_id is None else row.doc_id, ids.tolist()))
        assert row.start == start and len(ids) == row.n_tokens
        start += row.n_tokens
    assert [i for i, _ in found] == [i for i, _ in expected] and sorted(found) == expected
    for name in {row.file for row in index}:
        with pa.ipc.open_file(str(tmp_path / "out" / name)) as file:
            table = file.read_all()
        mask = np.array(table["mask"].to_pylist()).ravel()
        assert mask.sum() == sum(r.n_tokens for r in index if r.file == name) and not (~mask[:-1] & mask[1:]).any()
    assert sequences.write_sequences(docs.limit(0), str(tmp_path / "none"), vocabulary).count() == 0


def test_rollup_follows_inserts_deletes_and_revisions(spark, vocabulary, tmp_path):
    rows = [(i, t, f"s{i % 2}" if i % 5 else None, "en") for i, t in enumerate(ODD + odd_texts(30, 4))]
    make = lambda r: token_counts.group_totals(spark.createDataFrame(r, "doc_id int, text string, source string, lang string"), vocabulary, "v1")
    read = lambda df: sorted(map(tuple, df.collect()), key=str)
    rollup = token_counts.TokenRollup(spark, str(tmp_path))
    assert read(rollup.totals()) == []
    assert rollup.commit("first", came=make(rows))
    revised = [(i, (t or "") + " more", s, g) for i, t, s, g in rows[5:9]]
    for done in (True, False):
        assert rollup.commit("second", came=make(revised), went=make(rows[5:9] + rows[20:25])) is done
        assert read(rollup.totals()) == read(make(rows[:5] + revised + rows[9:20] + rows[25:]))
    assert rollup.commit("third", went=make(rows[:5] + revised + rows[9:20] + rows[25:])) and read(rollup.totals()) == []
    assert not rollup.commit("nothing")
    lengths = [len(i) for i in bpe.encoder(vocabulary).plain([t or "" for _, t, _, _ in rows])]
    assert make(rows).agg(F.sum("n_tokens")).first()[0] == sum(lengths)
