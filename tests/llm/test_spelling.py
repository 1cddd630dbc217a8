"""Near words and forms equal a comparison of all words with each other."""

import random
from collections import Counter

from sitelens.llm.spelling import gram_dictionary, letter_runs, near_words, rarest_grams, spelling_forms


def _near(a, b):
    """Whether exactly one inserted, deleted or replaced letter makes the words equal."""
    if len(a) > len(b):
        a, b = b, a
    same = 0
    while same < len(a) and a[same] == b[same]:
        same += 1
    return a != b and len(b) - len(a) <= 1 and a[same + (len(a) == len(b)):] == b[same + 1:]


def _plain_forms(words):
    counts = {w: n for w, n in Counter(w for w in words if w and len(w) >= 7).items() if n >= 2}
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    form = {}
    for w, n in counts.items():
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 10 * n else None
    rows = []
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return sorted(rows)


def _edited(rng, word, letters):
    at, kind = rng.randrange(len(word) + 1), rng.randrange(3)
    return word[:at] + (rng.choice(letters) if kind else "") + word[at + (kind != 1):]


def _vocabulary(rng):
    """Words made up from few letters and few syllables, with edited copies of them."""
    words = {"".join(rng.choice("ab") for _ in range(rng.randrange(7, 12))) for _ in range(150)}
    words |= {"".join(rng.choice(("tion", "en", "er", "ñas", "st")) for _ in range(rng.randrange(3, 7)))
              for _ in range(300)}
    words |= {_edited(rng, w, "abenñt") for w in list(words) for _ in range(3)}
    return sorted(w for w in words if len(w) >= 7) + ["a" * 300, "a" * 301, "ab" * 200]


def test_near_words_equal_a_full_comparison(spark):
    words = _vocabulary(random.Random(3))
    table = spark.createDataFrame([(w, 2) for w in words], "word string, n long")
    got = sorted((r.word, r.near) for r in near_words(table).collect())
    assert got == sorted((a, b) for a in words for b in words if _near(a, b))
    frequent = gram_dictionary(table)
    assert frequent
    for word in words:  # no edit reaches all grams that a word searches by
        taken = rarest_grams(word, frequent)
        assert all(any(not at <= i < at + len(gram) for at, gram in taken) for i in range(len(word) + 1))


def test_forms_and_roots(spark):
    rng = random.Random(4)
    words = [w for w in _vocabulary(rng)[::5] for _ in range(rng.choice((1, 2, 3, 25, 30)))]
    # A chain of three forms, a tie between two forms, and words that don't count.
    words += ["abcdefgh"] * 2 + ["abcdefgx"] * 20 + ["abcdefyx"] * 200 + ["abcdezyx"] * 2000
    words += ["tietietie"] * 2 + ["tietietia"] * 20 + ["tietietib"] * 20 + [None, "", "short", "short"]
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n int")
    assert sorted(map(tuple, spelling_forms(table).collect())) == _plain_forms(words)
    assert spelling_forms(table.limit(0)).count() == 0


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "Señales-ÉTUDIANTS abc1defghij WORDSWORDS"), (2, None), (3, "")],
                                 "doc_id long, text string")
    assert [tuple(r) for r in letter_runs(docs).collect()] == [
        (1, "señales"), (1, "Étudiants"), (1, "defghij"), (1, "wordswords")]
