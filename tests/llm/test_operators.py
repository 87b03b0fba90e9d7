"""Every corpus operator against brute force, a round trip or known cases, on small tables with odd rows."""

from __future__ import annotations

import base64
import json
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyfit.llm import bpe, embedding_dedup, exact_dedup, language, mixing, repeats, secret_scan, simhash, suffixes, token_files, toxicity

# Made-up texts: a few syllables at random, so that parts recur.
random.seed(7)
SYLLABLES = "the of ando er ing tion a ble sha re".split()


def prose(words: int) -> str:
    return " ".join("".join(random.choices(SYLLABLES, k=random.randint(1, 3))) for _ in range(words))


SHARED = prose(60)
TEXTS = [None, "", " \t\n", "ab ab ab ab", "Ünïcode – naïve 漢字 ½ it's  two  spaces\n  x ", SHARED, SHARED, SHARED + " end", prose(30) + SHARED + prose(30), "a" * 700, prose(4000)]
TEXTS += [prose(random.randint(1, 80)) for _ in range(20)]
TEXTS += [TEXTS[-1]] * 4


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3 + 1, t, "en" if i % 3 else None, None if i % 5 == 0 else f"s{i % 4}", "extra") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept string")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.filter("false")


def components(n, linked):
    label = list(range(n))
    changed = True
    while changed:
        changed = False
        for i in range(n):
            low = min([label[i], *(label[j] for j in range(n) if linked(i, j))])
            changed |= low != label[i]
            label[i] = low
    return label


def test_exact_copies(docs, empty):
    found = {r.doc_id: r for r in exact_dedup.copy_groups(docs, counters=2).collect()}
    texts = {i * 3 + 1: t or "" for i, t in enumerate(TEXTS)}
    for i, text in texts.items():
        same = [j for j, t in texts.items() if t == text]
        assert (found[i].keep_id, found[i].group_size, found[i].kept) == (max(same), len(same), i == max(same))
    kept = exact_dedup.drop_copies(docs.union(docs))
    assert kept.columns == docs.columns and kept.count() == len(set(texts.values()))
    assert exact_dedup.copy_groups(empty).count() == 0


def test_simhash_groups(docs, empty):
    found = sorted(simhash.near_duplicates(docs, 4, 4).collect())
    prints = [int(r.fingerprint, 16) for r in found]
    label = components(len(prints), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 4)
    assert [r.component_id for r in found] == [found[i].doc_id for i in label]
    assert simhash.drop_near_duplicates(docs.union(docs), 4, 4).count() == len(set(label))
    assert simhash.near_duplicates(empty, 4, 4).count() == 0


@pytest.mark.parametrize("distance", [3, 4])
def test_colliding_fingerprints(distance):
    centres = np.random.default_rng(1).integers(0, 1 << 63, 20, dtype=np.uint64)
    prints = np.unique([c ^ sum(1 << b for b in random.sample(range(64), random.randint(0, 3))) for c in centres.tolist() for _ in range(9)]).astype(np.uint64)
    a, b = simhash.colliding(prints, np.zeros(len(prints)), 64, 2, distance)
    assert all((int(prints[i]) ^ int(prints[j])).bit_count() <= distance for i, j in zip(a, b))
    found = {frozenset(p) for p in zip(a.tolist(), b.tolist())}
    joined = components(len(prints), lambda i, j: frozenset((i, j)) in found)
    assert joined == components(len(prints), lambda i, j: (int(prints[i]) ^ int(prints[j])).bit_count() <= distance)


def test_mix_meets_its_targets(docs, empty):
    rows = mixing.mix_report(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(rows) == len(TEXTS)
    total = sum(r.size for r in rows)
    by_source = {s: [r for r in rows if r.source == s] for s in {r.source for r in rows}}
    for some in by_source.values():
        assert some[0].source_size == sum(r.size for r in some) and some[0].target <= 2 * some[0].source_size + 1e-6
        assert abs(sum(r.taken for r in some) - some[0].target) <= max(r.size for r in some)
    assert sum(some[0].target for some in by_source.values()) == pytest.approx(1.5 * total)
    times = {r.doc_id: r["count"] for r in mixing.mix(docs).groupBy("doc_id").count().collect()}
    assert all(times.get(r.doc_id, 0) * r.size == r.taken for r in rows)
    assert mixing.mix_report(empty).count() == 0


def assert_repeats_removed(found, texts, length=200):
    starts: dict[bytes, int] = {}
    for t in texts.values():
        for i in range(len(t) - length + 1):
            starts[t[i : i + length]] = starts.get(t[i : i + length], 0) + 1
    for row in found.collect():
        text = texts[row.doc_id]
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if starts[text[i : i + length]] > 1:
                gone[i : i + length] = True
        assert bytes(row.kept) == bytes(b for b, g in zip(text, gone) if not g)
        assert sum(s.end - s.start for s in row.removed) == gone.sum()


def test_repeated_bytes(docs, empty):
    assert_repeats_removed(repeats.remove_repeats(docs, 200), {i * 3 + 1: (t or "").encode() for i, t in enumerate(TEXTS)})
    assert repeats.remove_repeats(empty).count() == 0


def test_common_line_in_different_surroundings(spark, monkeypatch):
    """However many documents share a line, few of its passages are compared in one shard."""
    line = prose(45)[:260]
    texts = {i: f"{prose(40)}{'xy'[i % 2] * (i % 7)}{line}{'z' * (i % 5)}{prose(40)}".encode() for i in range(80)}
    sizes, compared = [], repeats.comparable_passages

    def spy(*args):
        passages, spans, total = compared(*args)
        sizes.extend(r["count"] for r in passages.groupBy("key").count().collect())
        return passages, spans, total

    monkeypatch.setattr(repeats, "comparable_passages", spy)
    rows = spark.createDataFrame([(i, t.decode()) for i, t in texts.items()], "doc_id long, text string")
    assert_repeats_removed(repeats.remove_repeats(rows, 200, shard_rows=10), texts)
    assert sizes and max(sizes) <= 10


def test_suffix_array():
    for _ in range(300):
        text = bytes(random.choices(range(random.choice((1, 2, 4))), k=random.randint(1, 60)))
        assert suffixes.suffix_array(np.frombuffer(text, np.uint8)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_embeddings(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 16))
    rows = [(i, (centres[i % 6] + 0.04 * rng.normal(size=16)).tolist()) for i in range(60)] + [(60 + i, [1.0] * 16) for i in range(5)]
    odd = [(90, None), (91, [0.0] * 16), (92, [None] + [1.0] * 15), (93, [float("nan")] * 16), (94, [float("inf")] * 16)]
    found = {r.vec_id: r for r in embedding_dedup.near_duplicates(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    x = np.array([v for _, v in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.95
    label = components(len(rows), lambda i, j: near[i, j])
    assert [(found[i].n_links, found[i].component_id) for i in range(65)] == [(near[i].sum() - 1, label[i]) for i in range(65)]
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i, _ in odd)
    assert embedding_dedup.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_packed_ids():
    for ids in ([], [0], [255, 256, 70_000, 0, 1 << 24], random.choices(range(50_000), k=3000)):
        codes = token_files.TokenCodes(token_files.pack(np.array(ids, np.uint32)))
        assert codes.all().tolist() == ids == [codes[i] for i in range(len(codes))]


def test_token_files(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as f:
        text = f.read()
    tokenizer, start = Tokenizer.from_file(path), 0
    for row, t in zip(sorted(token_files.read_index(token_files.write_ids(docs, text, 0)).collect()), TEXTS):
        n = len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1
        assert (row.start, row.n_tokens) == (start, n)
        start += n
    assert token_files.read_index(token_files.write_ids(empty, text, 0)).count() == 0


def test_byte_pairs_round_trip(docs, empty):
    import tiktoken

    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoding = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in bpe.encode(docs, ranks).collect():
        text = TEXTS[(row.doc_id - 1) // 3] or ""
        assert row.ids == encoding.encode_ordinary(text) and bytes(row.decoded) == text.encode()
    assert bpe.encode(empty, ranks).count() == 0


def test_byte_pair_merges_are_not_spelled_out_in_plans(docs):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    assert len(bpe.encode(docs, ranks)._jdf.queryExecution().executedPlan().toString()) < 20_000


def test_first_merges_are_those_of_the_whole_word():
    """Joining sure pairs at once leaves fewer pairs to merge one by one, and the same tokens."""
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    chars = [""] * (max(ranks.values()) + 1)
    for piece, rank in ranks.items():
        chars[rank] = bpe._char(piece, rank)
    piece_of = {chars[rank]: piece for piece, rank in ranks.items()}

    def merged(parts: list[bytes]) -> list[bytes]:
        while True:
            rank, at = min(((ranks.get(a + b, bpe.NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))), default=(bpe.NEVER, 0))
            if rank == bpe.NEVER:
                return parts
            parts = [*parts[:at], parts[at] + parts[at + 1], *parts[at + 2 :]]

    words = ["a", "", *prose(400).split(" "), " whether", "aaaaaaa", " naïveté", "größer", "привет", "中日", "🙂🙂", "\n\n  ", "x"]
    begun = bpe.FirstMerges(ranks, chars)(words)
    assert [merged([piece_of[c] for c in w]) for w in begun] == [merged([bytes([b]) for b in w.encode()]) for w in words]
    assert sum(map(len, begun)) < 0.8 * sum(len(w.encode()) for w in words)


def test_words_of_many_segments_are_cut_in_one_search():
    import regex

    class Counted:
        calls = 0

        def __init__(self, pattern: str):
            self.pattern = regex.compile(pattern)

        def findall(self, text: str) -> list[str]:
            self.calls += 1
            return self.pattern.findall(text)

    parts = ["It's", " (well),", " 12ab", " two\n", "  wide", " ", " it's", "", " é!", "end"]
    for pattern in (bpe.SPLIT_PATTERN, r"\p{L}+"):
        words = Counted(pattern)
        found, begin, sizes = bpe.cut_words(parts, words)
        assert [found[b : b + n] for b, n in zip(begin, sizes)] == [words.pattern.findall(p) for p in parts]
    words = Counted(bpe.SPLIT_PATTERN)
    bpe.cut_words([" " + w for w in prose(400).split()], words)
    assert words.calls == 1


def test_byte_pairs_across_batches(spark):
    """Words that a task met in an earlier batch keep their tokens in later ones."""
    import tiktoken

    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoding = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    common = prose(300) + " "
    texts = [f"{prose(40)} {common * (bpe.BATCH_BYTES // len(common))}{prose(40)}" for _ in range(3)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {row.doc_id: row.ids for row in bpe.encode(rows, ranks).collect()}
    assert [found[i] for i in range(3)] == [encoding.encode_ordinary(text) for text in texts]


def test_secrets_are_confirmed():
    # invented credentials: only their structure is real
    part = lambda x: base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
    signed = f"{part({'alg': 'none'})}.{part({'sub': 'nobody'})}.c2ln"
    numbers = b"".join(b"\x02\x04" + bytes([i, 1, 2, 3]) for i in range(9))
    key = base64.b64encode(b"\x30" + bytes([len(numbers)]) + numbers).decode()
    text = f'é Password = "abcdefghijkl" AKIA{"A1" * 8} {signed} {key} {"ab12" * 4} token: short eyJhbGciOi.x.y'
    found = [(secret_scan.KINDS[k], text[a:b]) for a, k, b in secret_scan.find_spans(text)]
    assert ("assign", 'Password = "abcdefghijkl') in found and ("access", "AKIA" + "A1" * 8) in found
    assert ("hex", "ab12" * 4) in found and ("signed", signed) in found and ("key", key) in found
    assert len(found) == 5


def test_keys_end_where_they_say():
    # invented keys: only their structure is real
    def key(sizes: int) -> str:
        numbers = b"".join(b"\x02" + bytes([sizes]) + bytes([i + 1] * sizes) for i in range(9))
        return base64.b64encode(b"\x30\x81" + bytes([len(numbers)]) + numbers).decode()

    field = lambda x: len(x).to_bytes(4, "big") + x
    openssh = base64.b64encode(b"openssh-key-v1\0" + field(b"none") * 2 + field(b"") + b"\0\0\0\1" + field(b"p" * 40) + field(b"s" * 60)).decode()
    keys = [key(13), key(10), openssh]
    assert "=" not in keys[0]
    for whole in keys:
        for end in ("\n", "\r\n", "\\n", "\\r\\n"):
            broken = end.join(whole[i : i + 64] for i in range(0, len(whole), 64))
            for one in (whole, broken):
                text = f"BEGIN{end if end != chr(10) else ' '}{one}{end}Regards{end}{one}{end}{one}{end}and more"
                assert [text[a:b] for a, _, b in secret_scan.find_spans(text, frozenset({"key"}))] == [one] * 3


def test_only_private_keys_are_secrets():
    # invented keys: only their structure is real
    def item(tag: int, *parts: bytes) -> bytes:
        body = b"".join(parts)
        size = bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2, "big")
        return bytes([tag]) + size + body

    number = lambda n: item(2, bytes([n]) * n)
    kind, version = item(0x30, item(6, b"*made up"), item(5)), item(2, b"\0")
    rsa = item(0x30, version, *map(number, range(20, 28)))
    curve = item(0x30, item(2, b"\1"), item(4, b"n" * 32), item(0xA1, item(3, b"\0" + b"p" * 64)))
    cipher = item(0x30, item(6, b"*made up"), item(0x30, item(4, b"salt")))
    private = {
        "rsa": rsa,
        "dsa": item(0x30, version, *map(number, range(20, 25))),
        "curve": curve,
        "wrapped rsa": item(0x30, version, kind, item(4, rsa)),
        "wrapped curve": item(0x30, version, kind, item(4, curve)),
        "wrapped number": item(0x30, version, kind, item(4, item(4, b"k" * 32))),
        "encrypted": item(0x30, cipher, item(4, b"c" * 160)),
    }
    other = {
        "public": item(0x30, kind, item(3, b"\0" + item(0x30, number(90), number(3)))),
        "garbage inside": item(0x30, version, kind, item(4, b"garbage " * 10)),
        "digest": item(0x30, kind, item(4, b"d" * 32)),
        "too few numbers": item(0x30, *map(number, range(20, 24))),
    }
    for name, data in (private | other).items():
        for text in (base64.b64encode(data).decode(), data.hex().upper()):
            found = secret_scan.find_spans(f"see {text} there", frozenset({"key"}))
            assert found == ([(4, 3, 4 + len(text))] if name in private else []), name


def test_secret_scan_on_odd_rows(docs):
    assert all(r.secrets == [] for r in secret_scan.scan(docs).filter("doc_id < 20").collect())
    assert secret_scan.scan(docs).count() == len(TEXTS)


def test_language_of_held_out_texts(spark, docs, medium_root):
    rows = spark.read.parquet(f"{medium_root}/documents.parquet")
    model = language.fit(*language.training_sample(rows.filter("doc_id % 3 <> 1")))
    held = language.identify(rows, model).join(rows.select("doc_id", "lang"), "doc_id").filter("doc_id % 3 = 1")
    assert held.filter("lang = lang_pred").count() >= 0.98 * held.count()
    assert [r.lang_pred for r in language.identify(docs, model).orderBy("doc_id").limit(3).collect()] == ["und"] * 3
    assert language.identify(docs, None).filter("lang_pred <> 'und'").count() == 0
    assert language.keep_identified(docs, model).count() == len(TEXTS) - 3


def test_near_duplicates_with_clashing_ids(spark):
    """Rows are judged by their texts, whether they share a doc_id or have none."""
    one, two, three = prose(80), prose(80), prose(80)
    rows = [(1, one), (1, two), (1, two), (2, two), (None, one), (None, three), (None, three), (None, None), (3, "")]
    left = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 4, 1).collect()
    assert {(r.doc_id, r.text) for r in left} == {(1, one), (1, two), (None, three), (3, "")} and len(left) == 4


def test_extra_columns_of_any_name_survive(spark):
    names = ["_digest", "_size", "_top", "_gone", "_again", "_s", "_rate", "_times", "_time", "carried_0"]
    rows = [(i, f"{prose(30)} {i}", "web", *[f"{n} {i}" for n in names]) for i in range(6)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    for change in (exact_dedup.drop_copies, lambda d: simhash.drop_near_duplicates(d, 4, 1), lambda d: mixing.mix(d, share=1.0)):
        left = change(docs)
        assert left.columns == docs.columns
        assert {tuple(r) for r in left.collect()} == set(rows)


def test_languages_of_many_letters():
    """Scripts of hundreds of letters are told apart; numerals are no letters.  All texts are made up."""
    draw = random.Random(3)
    scripts = {
        "en": "etaoinshrdlucm",
        "ru": "оеаинтсрвлкмдп",
        "zh": [chr(0x4E00 + 37 * i) for i in range(400)],
        "ko": [chr(0xAC00 + 23 * i) for i in range(400)],
    }

    def text(lang: str) -> str:
        return " ".join("".join(draw.choices(scripts[lang], k=draw.randint(2, 7))) for _ in range(draw.randint(8, 40)))

    langs = [lang for lang in scripts for _ in range(60)]
    model = language.fit([text(lang) for lang in langs], langs)
    for lang in scripts:
        assert language.predict([text(lang) for _ in range(40)], model)[0].count(lang) >= 39
    assert language.predict(["½", "² ①", "", "12 .", "a"], model)[0] == ["und"] * 4 + ["en"]


def test_texts_stay_without_known_languages(docs):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    model = language.fit(*language.training_sample(unlabelled))
    assert language.keep_identified(unlabelled, model).count() == len(TEXTS) - 3


def test_toxic_clauses():
    toxic = [f"{prose(20)}. you are a {random.choice(('blorg', 'snarfling', 'snarfo'))} {prose(3)}" for _ in range(60)]
    model = toxicity.fit(toxic + [prose(25) for _ in range(200)], [1] * 60 + [0] * 200)
    read = model.reader()
    assert "blorg" in model.words
    aimed, negated, clean = (read(t) for t in ("you blorg", "not a blorg", "the ablorg of thing"))
    assert aimed[0] == 1 and negated[4] == 1 and sum(clean) == 0
    scores = model.scores([aimed, clean, read("")])
    assert scores[0] > 0.5 > scores[1] == scores[2]
    assert toxicity.fit([], []).scores([clean])[0] == 0.5
