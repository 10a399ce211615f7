"""Inner steps of the text operators against slow, plain versions, and cases without anything to learn from."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from carepulse.llm import language, mixing, packing, quality_model, repetition, secret_scan, toxicity
from carepulse.llm.tokens import byte_bpe_ids, tokenizer_file, word_encoder

rng = random.Random(17)
SCHEMA = "doc_id long, text string, lang string, n_chars long"


@pytest.mark.parametrize("text", [" " * 2_000_000 + "x", "a" + "\n" * 1_000_000, "a <|endoftext|>b<|endoftext|> <|startoftext|>"])
def test_ids_are_those_of_the_library(text):
    path = tokenizer_file("byte_bpe_50k.json")
    assert byte_bpe_ids(text, path).tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    path = tokenizer_file("word_bpe_49k.json")
    own = np.frombuffer(word_encoder(path).encode([text])[0], "<u4").tolist()
    assert own == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_each_piece_goes_where_it_leaves_least_room():
    bins, open_, closed, want = packing.OpenSequences(50, 6), [], [], []
    for piece in range(3000):
        length = min(50, int(rng.paretovariate(0.8)))
        closed += bins.add(length, (piece, length))
        fitting = [b for b in open_ if sum(n for _, n in b) + length <= 50]
        if fitting:  # the fullest that has room, the last one opened or filled of several
            best = max(fitting, key=lambda b: (sum(n for _, n in b), open_.index(b)))
            open_.remove(best)
        else:
            best = []
        best.append((piece, length))
        if sum(n for _, n in best) == 50:
            want.append(best)
            continue
        if len(open_) == 6:
            fullest = max(open_, key=lambda b: (sum(n for _, n in b), open_.index(b)))
            open_.remove(fullest)
            want.append(fullest)
        open_.append(best)
    assert closed == want and sorted(bins.close()) == sorted(open_)


def test_words_in_repeated_passages():
    for letters, n in (("ab", 30), ("abcdef", 60), ("abcdefghijklmnop", 200)):
        words = rng.choices(letters, k=n)
        words[20:20] = words[:7]
        windows = Counter(tuple(words[i:i + 4]) for i in range(len(words) - 3))
        covered = {i + k for i in range(len(words) - 3) if windows[tuple(words[i:i + 4])] > 1 for k in range(4)}
        assert repetition.measures([" ".join(words)], 4)["n_passage_words"].tolist() == [len(covered)]


def test_machine_sums_over_all_pairs():
    draw = np.random.default_rng(3)
    machine = quality_model.FactorisationMachine(draw.normal(size=40), draw.normal(size=(40, 5)))
    at, x = np.arange(3, 17), draw.normal(size=14)
    pairs = sum(x[i] * x[j] * machine.vectors[at[i]] @ machine.vectors[at[j]] for i in range(14) for j in range(i))
    assert machine.scores([(at, x)])[0] == pytest.approx(1 / (1 + np.exp(-(machine.weights[at] @ x + pairs))))


def test_language_score_is_a_mean_over_grams():
    model = language.fit(["der die das und", "the of and to"] * 10, ["de", "en"] * 10)
    text = "The und é"
    octets = f" {text.lower()} ".encode()
    grams = [octets[i:i + n] for n in language.GRAMS for i in range(len(octets) - n + 1)]
    buckets = [((int.from_bytes(g) + len(g)) * 2654435761 % 2 ** 32) >> 18 for g in grams]
    raw = (model.scores[buckets].mean(axis=0) + model.bias) / model.temperature
    assert model.posteriors([text])[0] == pytest.approx(np.exp(raw) / np.exp(raw).sum(), rel=1e-4)


def test_terms_are_matched_at_word_starts():
    # "grumbo" and "blarg" stand for insults.
    lexicon = toxicity.Lexicon((("grumbo", 2.0), ("blar", 1.0), ("blarg", 4.0)), ("blarg stone", "grumbold"))
    words = ["grumbo", "GRUMB0S", "blarg", "blarney", "stone", "xgrumbo", "grumbold", "ьlarg"]
    for _ in range(200):
        text = " ".join(rng.choices(words, k=12))
        folded, total = toxicity.fold(text), 0.0
        for m in re.finditer(r"(?<= )\w+", folded):
            rest = folded[m.start():]
            if not any(rest.startswith(e) for e in lexicon.exceptions):
                total += max((weight for term, weight in lexicon.terms if rest.startswith(term)), default=0.0)
        assert lexicon.measures(text)[1] == pytest.approx(np.log1p(total))


def test_harmless_phrases_become_exceptions():
    # "grumbo" stands for an insult that is also the first half of a harmless name.
    words = ["".join(rng.choices("cdefhk", k=7)) for _ in range(200)]
    toxic = [" ".join([*rng.choices(words, k=30), "grumbo", *rng.choices(words, k=3)]) for _ in range(40)]
    clean = [" ".join(rng.choices(words, k=30)) for _ in range(300)]
    clean[:3] = [f"{text} grumbo fish" for text in clean[:3]]
    lexicon = toxicity.learn(toxic + clean, np.array([1] * len(toxic) + [0] * len(clean)), least_weight=2.0)
    assert "grumbo fish" in lexicon.exceptions
    assert lexicon.measures("a grumbo fish")[1] == 0 < lexicon.measures("a grumbo")[1]


def test_rare_language_is_learnt(spark):
    rows = [(" ".join(rng.choices(["the", "of", "and", "to", f"w{i}"], k=20)) + f" {i}", "en") for i in range(3000)]
    rows += [(" ".join(rng.choices(["der", "und", "ist", "ß"], k=20)) + f" {i}", "de") for i in range(15)]
    frame = spark.createDataFrame(rows + [("x" * 60_000, "xx")], "text string, lang string")
    model = language.fit_on_table(frame, rows=200)
    assert model.classes == ["de", "en"]
    assert model.posteriors(["der ist und"])[0].argmax() == 0


def test_nothing_to_learn_from(spark):
    model = language.fit([], [])
    texts = spark.createDataFrame([(1, "some words", None, 3), (2, None, None, None)], SCHEMA)
    found = texts.select(language.predict(F.col("text"), model).alias("p")).select("p.*").collect()
    assert [tuple(r) for r in found] == [("und", 0.0, False)] * 2
    for docs in (texts, texts.limit(0)):
        assert mixing.mix(docs, {"en": 1.0}).count() == docs.count()
        assert [r.rate for r in mixing.document_rates(docs, {"en": 1.0}).collect()] == [1.0] * docs.count()
    machine = quality_model.fit([], np.zeros(0))
    assert machine.scores([quality_model.features("some words", 3)]).tolist() == [0.5]
    assert toxicity.learn([], np.zeros(0, int)).score("some words") == 0.5


def test_long_half_tokens_take_linear_time(spark):
    # Made-up tokens: beginnings only, then two whole ones.
    texts = ["eyJ" * 300_000, "eyJ" * 9 + "." + "eyJ" * 9, f"a eyJ{'a' * 12}.eyJ{'b' * 12}.{'c' * 12} eyJx.eyJ{'d' * 10}.eyJ{'e' * 10}.{'f' * 10}"]
    found = secret_scan.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), secret_scan.MORE_RULES)
    spans = {r.doc_id: [(s.start, s.end) for s in r.spans] for r in found.collect()}
    plain = re.compile(r"eyJ[\w-]{10,}\.eyJ[\w-]{10,}\.[\w-]{10,}", re.A)
    assert spans == {0: []} | {i: [m.span() for m in plain.finditer(texts[i])] for i in (1, 2)}
