"""Ranked search, whitening and piece encoding against plain versions on small odd tables."""

import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

from featureline.llm import pieces, search, whitening

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
CLASHING = "rank int, score int, ids string, query int, x int, n int"


def terms(text):
    return TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(docs, items, top):
    """The ranking, worked out document by document."""
    held = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, length = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    rarity = Counter(t for _, c in held for t in c)
    for item, text in items:
        scored = []
        for i, count in held:
            score = 0
            for t in terms(text):
                if count[t]:
                    w = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * rarity[t] + 1)))
                    m = 25 + 75 * sum(count.values()) * n_docs // length
                    score += w * (1_000_000_000 * count[t] // (1000 * count[t] + 8 * m))
            if score > 0:
                scored.append((-score, i is None, i or 0, i))
        yield from ((item, rank + 1, i, -s) for rank, (s, _, _, i) in enumerate(sorted(scored)[:top]))


@pytest.mark.parametrize("block", [search.BLOCK_BYTES, 1500])
def test_ranked_search(spark, monkeypatch, block):
    monkeypatch.setattr(search, "BLOCK_BYTES", block)
    monkeypatch.setattr(search, "SLICE", 50)
    random = np.random.default_rng(2)
    vocabulary = [f"w{i}" for i in range(150)] + ["É", "naïve", "日本"]
    share = 1 / np.arange(1, len(vocabulary) + 1)
    text = lambda n: " ".join(random.choice(vocabulary, n, p=share / share.sum()))
    docs = [(i, text(int(random.integers(1, 80)))) for i in range(300)]
    docs += [(500 + i, "w1, W1; w7-w9") for i in range(40)] + [(900, None), (901, ""), (902, " .,\n"), (None, text(9)), (903, "w3 " * 40_000), (904, "w5"), (904, "w5")]
    items = [(i, text(12)) for i in range(8)] + [(20, "w1 w7 w7"), (20, "w1 w7 w7"), (21, None), (22, "unheard of"), (23, text(400)), (None, "É W5!")]
    df = spark.createDataFrame([(*d, 1, 2, "x", 3, 4, 5) for d in docs], f"doc_id long, text string, {CLASHING}").repartition(5)
    asked = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, rank int")
    result = search.ranked_search(df, asked, top=10)
    assert result.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, result.collect())) == Counter(plain_search(docs, items, 10))
    assert search.ranked_search(df.limit(0), asked).count() == search.ranked_search(df, asked.limit(0)).count() == 0


@pytest.mark.parametrize("weighted", [False, True])
def test_whitening(spark, weighted):
    random = np.random.default_rng(3)
    v = random.normal(size=(400, 12)) @ random.normal(size=(12, 12))
    v[:150] = v[0]
    odd = [(900, None), (901, [None] * 12), (902, [float("nan")] * 12), (903, [float("inf")] * 12), (904, []), (None, v[7].tolist()), (7, v[7].tolist())]
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + odd
    df = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, embedding array<double>, x int, n int").repartition(4)
    result = defaultdict(list)
    for r in whitening.whiten(df, components=5, weighted=weighted).orderBy("component").collect():
        result[r["vec_id"]].append(r)
    x = np.floor(64 * np.vstack([v, v[7], v[7]])).astype(np.int64) + 1_000_000
    fitted = x if weighted else np.unique(x, axis=0)
    n, s = len(fitted), fitted.sum(0)
    assert set(result) == {*range(400), None} and len(result[7]) == 10
    variances = np.sort(np.linalg.eigvalsh(np.cov(fitted.T, bias=True)))[::-1]
    white = np.array([[r["whitened"] for r in result[i]] for i in range(400) if i != 7])
    for i in range(400):
        assert result[i][0]["n"] == n and result[i][0]["deviation"] == sum((n * int(a) - int(b)) ** 2 for a, b in zip(x[i], s))
    assert np.allclose([r["explained"] for r in result[0]], variances[:5] / variances.sum())
    assert 0 <= result[0][0]["identity_error"] < 1e-9
    # The components are the projections of the centred vectors, up to their signs.
    _, directions = np.linalg.eigh(np.cov(fitted.T, bias=True))
    expected = (x[:400] - s / n) @ directions[:, ::-1][:, :5] / np.sqrt(variances[:5])
    expected = np.delete(expected, 7, 0)
    assert np.allclose(white * np.sign((white * expected).sum(0)), expected, atol=1e-8)


def test_whitening_of_odd_tables(spark):
    df = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert whitening.whiten(df([])).count() == 0
    assert whitening.whiten(df([(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    two_lengths = [(i, [float(i), 0.0]) for i in range(5)] + [(i, [float(i**2), 1.0, float(i)]) for i in range(5, 10)]
    rows = whitening.whiten(df([*two_lengths, (10, [1e300, 0.0])])).collect()
    assert Counter(r["vec_id"] for r in rows) == Counter({**{i: 1 for i in range(5)}, **{i: 2 for i in range(5, 10)}, 10: 1})
    assert all(math.isfinite(r["whitened"]) for r in rows)


TEXTS = [
    "It's  two\n\nlines", "", None, " ", "  a   b  ", "▁x ▁ y", "日本語 ☃ \U0001F600 x", "a\tb\x00c", "<s> </s> <unk> <0x41>", "é" * 50,
    "x" * 20_000, "word " * 20_000, " \n" * 5_000, "012 345", "é   　",
]


def test_pieces_match_their_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    rows = [*enumerate(TEXTS), (None, "no name"), (3, " ")]
    df = spark.createDataFrame([(*r, 1, 2, "x", 3, 4, 5) for r in rows], f"doc_id long, text string, {CLASHING}").repartition(3)
    encoded = pieces.encode_pieces(df, path, decode=True)
    result = Counter((r["doc_id"], tuple(r["ids"]), r["decoded"]) for r in encoded.collect())
    ids = [(i, model.encode(t or "")) for i, t in rows]
    assert result == Counter((i, tuple(x), model.decode(x)) for i, x in ids)
    assert Counter(map(tuple, pieces.decode_pieces(encoded, path).collect())) == Counter((i, model.decode(x)) for i, x in ids)
    assert pieces.encode_pieces(df.limit(0), path).count() == 0
    for r in encoded.where("doc_id is not null").collect():
        raw, start = (TEXTS[r["doc_id"]] or "").encode(), 0
        assert len(r["ids"]) == len(r["ends"]) and (r["ends"] or [0])[-1] == len(raw)
        for i, end in zip(r["ids"], r["ends"]):
            written = model.id_to_piece(i).replace("▁", " ").encode()
            covered = raw[start:end].replace("▁".encode(), b" ")
            assert covered in (written, written[1:]) or model.is_byte(i) and end - start == 1
            start = end


@pytest.mark.parametrize("tidy", [False, True])
def test_normaliser_follows_the_compiled_map(tidy):
    library = SentencePieceNormalizer(rule_name="nmt_nfkc", add_dummy_prefix=tidy, escape_whitespaces=False, remove_extra_whitespaces=tidy)
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(library.serialized_model_proto())
    own = pieces.Normaliser(pieces.read_character_map(proto.normalizer_spec.precompiled_charsmap), tidy, tidy)
    random = np.random.default_rng(4)
    for _ in range(500):
        text = "".join(random.choice(list("ab   \n\t①ｶﾞＡéé日ﬁ"), random.integers(0, 14)))
        expected, places = library.normalize(text, with_offsets=True)
        normal, source = own(text)
        assert normal == expected
        starts = [len(normal[:i].encode()) for i in range(len(normal))]
        assert source[starts].tolist() == [len(text[:p].encode()) for p in places[: len(normal)]]
