"""Spelling variants against a comparison of all words, on made-up words."""

import random
from collections import Counter

from carepulse.llm import spelling

rng = random.Random(11)


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else len(b) == len(a) + 1 and a[same:] == b[same + 1:])


def edited(word):
    i, letter = rng.randrange(len(word)), rng.choice("abcdé")
    return rng.choice([word[:i] + word[i + 1:], word[:i] + letter + word[i:], word[:i] + letter + word[i + 1:]])


def made_up_words():
    words = {"".join(rng.choices(["ab", "cd", "dé", "a", "ccc"], k=rng.randint(4, 7))) for _ in range(150)}
    words |= {edited(edited(w)) for w in words} | {edited(w) for w in words}
    words |= {"a" * n for n in (6, 7, 8, 300, 301)} | {"x" * 4000}
    return {w: rng.choice([5, 6, 30, 200, 1000]) for w in words if len(w) >= 6}


def test_variants_equal_a_comparison_of_all_words(spark):
    n = made_up_words()
    near = {a: [b for b in n if one_edit(a, b)] for a in n}
    form = {}
    for a in n:
        best = min(near[a], key=lambda b: (-n[b], b), default=None)
        form[a] = best if best and n[best] >= 5 * n[a] else None

    def root(a):
        return root(form[a]) if form[a] else a

    want = {(a, form[a], root(a), n[a], len(near[a]), n[form[a]] if form[a] else None) for a in n}
    frame = spark.createDataFrame(list(n.items()), "word string, n long").repartition(3)
    got = spelling.spelling_variants(frame).collect()
    assert len(got) == len(n) and set(map(tuple, got)) == want
    assert any(form[form[a]] for a in n if form[a])  # chains of forms occur


def test_empty_vocabulary(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_of_texts(spark):
    texts = ["Grüße ÄPFEL-Apfelmus apfelmus, short 🙂apfelmus1apfelmus", None, "", "APFELMUS " * 3, "Grüße" * 30_000]
    frame = spark.createDataFrame([(t, 0, "x") for t in texts], "text string, n long, word string")
    got = Counter({r.word: r.n for r in spelling.word_counts(frame, least_count=1).collect()})
    assert got == {"apfelmus": 7, "grüße" * 30_000: 1}


def test_frequent_grams_grow():
    frequent = frozenset({"\x02a", "ab", "aba"})
    grams, bound = spelling.variable_grams("abab", frequent, 2, 4)
    assert grams == ["\x02ab", "abab", "ba", "ab\x03", "b\x03"] and bound == 3
