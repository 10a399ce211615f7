"""The text operators on small made-up tables with odd rows, against brute force or exact round trips."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carepulse.llm import (
    exact_dedup, language, mixing, packing, quality_model, range_coder, repetition, secret_scan, simhash, token_files,
    toxicity,
)
from carepulse.llm.queries import new_index_name
from carepulse.llm.rows import keep_rows, row_key, text_digest
from carepulse.llm.tokens import WordEncoder, byte_bpe_ids, tokenizer_file, word_encoder
from carepulse.session import new_run_dir

SCHEMA = "doc_id long, text string, lang string, key string, digest string, component long"  # the last clash with helpers
rng = random.Random(3)
WORDS = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(900)]


def prose(n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


BASE = prose(300)
TEXTS = [None, "", " \n\t", "one", "Ünï çødé　x\x1cy  z \n\n w<|endoftext|>", BASE, BASE, BASE.replace(" ", "  ", 3),
         BASE + " more", prose(60), "same line\n" * 40, prose(4000), *(prose(rng.randint(1, 200)) for _ in range(40))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "xx", None, "d", i) for i, t in enumerate(TEXTS)]
    rows += [rows[5], rows[9], (None, BASE, None, None, None, None), (None, None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates(spark, docs, empty):
    index = new_index_name()
    rows = docs.select("doc_id", "text").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r.text or ""].append(r.doc_id)
    want = Counter()
    for r in rows:
        own = groups[r.text or ""]
        top = max((i for i in own if i is not None), default=None)
        want[r.doc_id, top, len(own), r.doc_id == top, hashlib.sha256((r.text or "").encode()).hexdigest()] += 1
    got = exact_dedup.deduplicate(docs, index).withColumn("digest", F.lower(F.hex("digest")))
    assert Counter(map(tuple, got.collect())) == want
    # The same delivery again decides alike; an older text that comes back under a new id goes.
    assert Counter(map(tuple, exact_dedup.deduplicate(docs, index).withColumn(
        "digest", F.lower(F.hex("digest"))).collect())) == want
    later = spark.createDataFrame([(999, BASE), (1000, "new text")], "doc_id long, text string")
    assert [r.doc_id for r in exact_dedup.drop_duplicates(later, index).collect()] == [1000]
    kept = exact_dedup.drop_duplicates(docs, new_index_name())
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted(groups)
    assert exact_dedup.drop_duplicates(empty, new_index_name()).count() == 0


def test_first_delivery_is_joined_to_the_empty_index(docs, monkeypatch):
    kinds, join = [], type(docs).join

    def noted(self, other, on=None, how=None):
        kinds.append(how)
        return join(self, other, on, how)

    monkeypatch.setattr(type(docs), "join", noted)
    exact_dedup.deduplicate(docs, new_index_name())
    assert "left_anti" in kinds


def slow_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs, empty):
    rows = simhash.near_duplicates(docs).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    prints = {i: slow_fingerprint(t) for i, t in texts.items() if i is not None}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    assert len(rows) == docs.count()
    for r in rows:
        if r.doc_id is not None:
            assert (r.fingerprint % 2**64, r.component_id) == (prints[r.doc_id], group[r.doc_id])
    assert sorted(r.doc_id for r in simhash.drop_near_duplicates(docs).collect()) == sorted(set(group.values()))
    assert simhash.drop_near_duplicates(empty).count() == 0


def test_dense_group_of_fingerprints_is_connected_in_chunks(spark):
    values = {rng.getrandbits(64)}
    for _ in range(600):  # a cloud in which neighbours differ by one to three bits
        values.add(rng.choice(sorted(values)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    values |= {rng.getrandbits(64) for _ in range(300)}
    signed = [int(np.uint64(v).view(np.int64)) for v in sorted(values)]
    frame = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    array = np.array(signed)

    def labels(pairs):
        near = defaultdict(set)
        for a, b in pairs:
            near[a].add(b)
            near[b].add(a)
        label = {}
        for v in signed:
            stack = [] if v in label else [v]
            while stack:
                x = stack.pop()
                if x not in label:
                    label[x] = v
                    stack += near[x]
        return label

    every = [(v, int(w)) for v in signed for w in array[np.bitwise_count((array ^ v).view(np.uint64)) <= 4] if w != v]
    for blocks, chunk in ((5, 64), (6, 8192)):
        found = simhash.close_pairs(frame, 4, blocks, chunk).collect()
        assert all((a % 2**64 ^ b % 2**64).bit_count() <= 4 for a, b in found)
        assert labels(found) == labels(every)


def test_repetition_counts(docs, empty):
    for r in docs.select("text", repetition.repetition(F.col("text")).alias("m")).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        seen = Counter(zip(words, words[1:], words[2:]))
        twice = {j for i, w in enumerate(zip(words, words[1:], words[2:])) if seen[w] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in (r.text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert r.m[:5] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", r.text or "")),
                           len(lines) - len(set(lines)), len(twice))
    assert empty.select(repetition.repetition(F.col("text"))).count() == 0


def test_longest_repeat_against_brute_force():
    for n in (1, 2, 7, 40):
        for letters in "a", "ab", "abcd":
            text = [rng.choice(letters) for _ in range(n)]
            got = repetition.measures([" ".join(text), "other words"], 2)["longest_repeat"].tolist()
            want = max((k for k in range(1, n) if len({tuple(text[i:i + k]) for i in range(n - k + 1)}) < n - k + 1),
                       default=0)
            assert got == [want, 0]


def test_each_repetition_rule_rejects_on_its_own(spark):
    def repeating(passage, others):
        words = [f"w{i}" for i in range(passage + others)]
        return " ".join(words + words[:passage])

    texts = {"clean": repeating(12, 200), "share": repeating(40, 120), "longest": repeating(120, 1000)}
    m = F.col("m")
    rows = spark.createDataFrame(list(texts.items()), "name string, text string").select(
        "name", repetition.repetition(F.col("text")).alias("m")).select(
        "name", repetition.base_failed(m).alias("base_failed"), repetition.passes(m).alias("passes"),
        repetition.passes(m, max_share=1.0).alias("any_share"), repetition.passes(m, max_longest=10**6).alias("any_length"))
    assert {r.name: r[1:] for r in rows.collect()} == {
        "clean": (False, True, True, True), "share": (False, False, True, False), "longest": (False, False, False, True)}


def test_packing(docs, empty):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for text in TEXTS:
        assert byte_bpe_ids(text, path).tolist() == library.encode(text or "", add_special_tokens=False).ids
    want = Counter(tuple(library.encode(r.text or "", add_special_tokens=False).ids) + (0,) for r in docs.collect())
    rows = packing.pack_documents(docs, path, max_tokens=512, open_sequences=4).collect()
    parts = defaultdict(list)
    got = Counter()
    assert len({r.sequence_id for r in rows}) == len(rows)
    for r in rows:
        at = 0
        for p in r.pieces:
            assert p.offset == at
            at += p.length
            ids = r.ids[p.offset:at]
            assert p.ids_crc32 == zlib.crc32(np.array(ids, "<u4"))
            if p.piece or p.length == 512:
                parts[p.doc_id].append((p.start, ids))
            else:
                parts[p.doc_id].append((p.start, ids))
        assert at == len(r.ids) <= 512
    for i, pieces in parts.items():
        if i is not None and i not in (5, 9):  # ids of repeated rows
            got[tuple(x for _, ids in sorted(pieces) for x in ids)] += 1
    assert not got - want and sum(len(r.ids) for r in rows) == sum(len(k) * n for k, n in want.items())
    assert packing.pack_documents(empty, path).count() == 0


def test_token_files(spark, docs, empty):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for text, ids in zip(TEXTS, word_encoder(path).encode(TEXTS)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text or "", add_special_tokens=False).ids
    folder = new_run_dir(spark, "token_files_test")
    token_files.write_token_files(docs, folder, path)
    at = 0
    rows = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in docs.collect()), key=lambda i: -1 if i is None else i)
    for r in rows:
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(r.ids), zlib.crc32(np.array(r.ids, "<u4")))
        at += r.n_tokens
        if r.doc_id is not None:
            assert r.ids == library.encode(TEXTS[r.doc_id] or "", add_special_tokens=False).ids + [1]
    folder = new_run_dir(spark, "token_files_test")
    token_files.write_token_files(empty, folder, path)
    assert token_files.read_token_files(spark, folder).count() == 0


def test_capitals_and_closing_punctuation_make_no_new_words():
    encoder = WordEncoder(tokenizer_file("word_bpe_49k.json"))
    encoder.encode(["Grumbo grumbo, GRUMBO\ngrumbo!", "grumbo."])
    assert set(encoder.words) == {"", "grumbo", ",", "!", "."}
    texts = ["É. é, E\u0301! H\u0331. ΣΑΣ. İx", "Don't. 'S. a.\" b?!, \"C.\"", "<|ENDOFTEXT|>. A<|endoftext|>.", "ЖЁ; 12. 漢字, ẞ.", None]
    texts += [f"a{chr(c)}. B{chr(c)}C, {chr(c)}!" for c in range(1, 0x500)]
    want = [encoder.tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    for got in (encoder.encode(texts), encoder.encode(pa.array(["é"] * 9 + texts)[9:])):
        assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == want


def test_range_coder_blocks_decode_alone():
    draw = np.random.default_rng(3)
    blocks = [np.resize(draw.integers(0, 49000, n // 3 + 1), n).astype("<u4") for n in (1, 7, 8, 9, 300, 4096)]
    for block, payload in zip(blocks, range_coder.encode_blocks(blocks)):
        assert (range_coder.decode_blocks([payload])[0] == block).all()
    with pytest.raises(ValueError):
        range_coder.encode_blocks([np.zeros(range_coder.MOST_IDS + 1, "<u4")])


def test_range_coder_round_trip_and_damage():
    draw = np.random.default_rng(2)
    blocks = [draw.zipf(1.3, n).clip(0, 49000).astype("<u4") for n in (1, 5, 700, 2000)] + [np.full(900, 7, "<u4")]
    payloads = range_coder.encode_blocks(blocks)
    assert all((a == b).all() for a, b in zip(blocks, range_coder.decode_blocks(payloads)))
    assert len(payloads[-1]) < 80
    # A byte is flipped on purpose.
    broken = payloads[2][:200] + bytes([payloads[2][200] ^ 1]) + payloads[2][201:]
    with pytest.raises(ValueError):
        range_coder.decode_blocks([broken])


def test_secrets(spark, empty):
    # Made-up credentials.
    texts = ["pässword = 'x' password: \"abc/DEF=123\" token=ab api-key=zzzzzzz", "AKIA" + "Q7" * 9 + " AKIA123",
             "🙂 id 0123456789abcdef0123456789 SECRET:token=abcdef", None, "", "ghp_" + "a1" * 20, "passwd=" + "k" * 50000]
    got = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                   secret_scan.BASE_RULES + secret_scan.MORE_RULES)
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in got.collect()}
    assign = re.compile(secret_scan.BASE_RULES[0].pattern, re.A)
    for i, text in enumerate(texts):
        want = [("assign", *m.span()) for m in assign.finditer(text or "") if len(m[2]) >= 6]
        want += [("access", *m.span()) for m in re.finditer(r"AKIA[A-Z0-9]{16,}", text or "")]
        want += [("hex", *m.span()) for m in re.finditer(r"[0-9a-f]{24,}", text or "")]
        want += [("code_host_token", *m.span()) for m in re.finditer(r"ghp_\w{36,}", text or "")]
        assert sorted(got[i]) == sorted(want)
    assert secret_scan.find_secrets(empty, secret_scan.BASE_RULES).count() == 0


def test_trigram_queries():
    assert secret_scan.trigram_query("(?:abcd|xyz)[0-9]+") == [{"abc", "bcd"}, {"xyz"}]
    assert secret_scan.trigram_query("ab[cd]e") == [{"abc", "bce"}, {"abd", "bde"}]
    assert secret_scan.trigram_query("[0-9]+x") is None


def test_models_tell_classes_apart_and_take_odd_rows(spark, docs, empty):
    # Two made-up languages; "grumbo" and "blarg" stand for insults.
    a, b = WORDS[:300], [w[::-1].upper() + "ß" for w in WORDS[300:600]]
    rows = []
    for i in range(600):
        words = [rng.choice(a if i % 3 else b) for _ in range(60)]
        if i % 4 == 0:
            words[5] = rng.choice(["grumbo", "blarg", "BLARGS", "gгumb0"])
        rows.append((i, " ".join(words) + (" $$$ !!" * 9 if i % 5 == 0 else ""), "a" if i % 3 else "b", 400))
    train, test = rows[:450], rows[450:]
    model = language.fit([r[1] for r in train], [r[2] for r in train])
    got = spark.createDataFrame(test, "doc_id long, text string, lang string, n_chars long").select(
        "lang", language.predict(F.col("text"), model).alias("p")).collect()
    assert np.mean([r.lang == r.p.lang_pred for r in got]) > 0.97
    odd = docs.select("text", language.predict(F.col("text"), model).alias("p")).collect()
    assert all((r.p.lang_pred == "und") == (not any(map(str.isalpha, r.text or ""))) for r in odd)

    lexicon = toxicity.learn([r[1] for r in train], np.array([r[0] % 4 == 0 for r in train], int))
    assert np.mean([(lexicon.score(r[1]) >= 0.5) == (r[0] % 4 == 0) for r in test]) > 0.97
    assert lexicon.score(None) < 0.5
    assert toxicity.Lexicon((("trash", 5.0),), ("trash can",)).measures("a trash can, a TR4SH CAN")[1] == 0

    machine = quality_model.fit([quality_model.features(r[1], r[3]) for r in train], np.array([r[0] % 5 > 0 for r in train]))
    scores = machine.scores([quality_model.features(r[1], r[3]) for r in test])
    assert np.mean((scores >= 0.5) == [r[0] % 5 > 0 for r in test]) > 0.97
    assert 0 <= machine.scores([quality_model.features(None, None)])[0] <= 1

    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long")
    rates = mixing.document_rates(frame, {"a": 0.5, "b": 0.5}, train_rows=400).collect()
    total = Counter()
    for r in rates:
        for name, p in r.domains.items():
            total[name] += p * r.tokens * r.rate
    assert abs(total["a"] / total["b"] - 1) < 0.02 and min(r.rate for r in rates) >= 0
    mixed = mixing.mix(frame, {"a": 0.5, "b": 0.5}, train_rows=400)
    assert mixed.columns == frame.columns and mixed.select("doc_id").distinct().count() == 600
    assert mixing.mix(empty, {"a": 1.0}).count() == 0
    assert mixing.mix(docs, {"xx": 1.0}).count() == docs.count()


def test_terms_count_in_different_texts_that_share_a_long_word():
    # "grumbo" and "blarg" stand for insults.
    draw = random.Random(5)
    texts = [" ".join(draw.choices(WORDS, k=40)) for _ in range(48)]
    copied = texts[0]
    toxic = [f"{t} internationally grumbo" for t in texts[1:9]] + [f"{copied} blarg {w}" for w in WORDS[:8]]
    lexicon = toxicity.learn(toxic + texts[9:], np.array([1] * len(toxic) + [0] * len(texts[9:])), least_weight=2.0)
    terms = [term for term, _ in lexicon.terms]
    assert any("grumbo".startswith(t) for t in terms) and not any("blarg".startswith(t) for t in terms)


def test_near_copies_against_brute_force():
    draw = random.Random(6)
    texts = [None, "", "one"]
    for _ in range(150):
        words = (draw.choice(texts) or "").split() if draw.random() < 0.6 else draw.choices(WORDS[:60], k=draw.randint(1, 30))
        texts.append(" ".join([w for w in words if draw.random() > 0.05] + draw.choices(WORDS[:60], k=draw.randint(0, 2))))
    labels, kept = np.array([draw.randint(0, 1) for _ in texts]), []
    sets = [set(toxicity.fold(t).split()) for t in texts]
    for i, own in enumerate(sets):
        if not any(labels[i] == labels[j] and 5 * len(own & sets[j]) >= 4 * len(own | sets[j]) for j in kept):
            kept.append(i)
    assert toxicity.without_near_copies(texts, labels) == kept and len(kept) < len(texts)


def test_language_model_learns_every_label_beside_a_very_frequent_text(spark):
    draw = random.Random(7)
    different = [(" ".join(draw.choices(WORDS, k=20)), "ab"[i % 2]) for i in range(200)]
    # A text that is drawn for learning, whatever else is.
    frequent = next(t for t in (f"often {i}" for i in range(10**6))
                    if int(np.uint64(xxhash.xxh64_intdigest(t.encode(), 42)).view(np.int64)) % 1_000_000 < 50_000)
    frame = spark.createDataFrame([(frequent, "a")] * 400 + different, "text string, lang string").coalesce(1)
    assert language.fit_on_table(frame, rows=100).classes == ["a", "b"]


def test_rates_reach_targets_when_domains_overlap(spark):
    # Made-up probabilities that mix four domains in every document.
    draw = np.random.default_rng(0)
    parts = np.full((2000, 4), 0.3)
    parts[np.arange(2000), draw.choice(4, 2000, p=[0.15, 0.6, 0.1, 0.15])] += 8
    p = draw.gamma(parts)
    p /= p.sum(axis=1, keepdims=True)
    tokens = draw.lognormal(5, 0.8, 2000).astype(int)
    rows = spark.createDataFrame(list(zip(tokens.tolist(), p.tolist())), "tokens long, p array<double>").coalesce(1).cache()
    shares = {"a": 0.18, "b": 0.5, "c": 0.14, "d": 0.18}
    rate = mixing.fit_rates(rows, list(shares), shares, least_rate=1.0, tolerance=2e-3)
    got = rows.select("tokens", "p", rate.alias("rate")).toPandas()
    assert got["rate"].min() >= 1
    total = (got["tokens"] * got["rate"]).to_numpy() @ np.array(got["p"].tolist())
    target = mixing.targets(tokens @ p, list(shares), shares)
    assert np.abs(total - target).sum() < 0.0021 * target.sum()


def test_keep_rows_takes_one_row_for_each_key(docs):
    keys = docs.filter("doc_id = 5").select(row_key(F.col("doc_id"), text_digest(F.col("text"))).alias("key"))
    assert [r.doc_id for r in keep_rows(docs, keys).collect()] == [5]
