"""Collocations against a brute-force count. All texts are made up for the test."""

import random
import re
from collections import Counter, defaultdict

from tidewater.llm.collocations import collocations


def listed_phrases(rows, min_count, max_words, top):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, max_words + 1):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, count in counts.items():
        frequent = {phrase: a for phrase, a in count.items() if len(phrase) > 1 and a >= min_count}
        inside = {phrase[i:j] for phrase, a in frequent.items() for i in range(len(phrase)) for j in range(i + 2, len(phrase) + 1)
                  if j - i < len(phrase) and a >= count[phrase[i:j]]}
        scored = []
        for phrase in set(frequent) - inside:
            a = frequent[phrase]
            score, k = min((1000 * a * totals[lang] // (count[phrase[:k]] * count[phrase[k:]]), k) for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), count[phrase[:k]], count[phrase[k:]]))
        found += [(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


def test_equal_to_counted_phrases(spark):
    """Odd white space, control characters, repeated rows, ties and words that overlap themselves."""
    draw = random.Random(8)
    words = ["a", "B", "b,", "ha", "ha", "c d", "　", "é", "É", "x\x1cy", "Ende.", "\n", "\t", "🙂", "", "up!"]
    rows = [(draw.choice(["en", "de", None]), " ".join(draw.choices(words, k=draw.choice([1, 5, 60])))) for _ in range(80)]
    rows += [("en", "one two three four five six seven")] * 5 + [("en", None), (None, ""), ("fr", "ha " * 3000), ("ü", " . ")]
    docs = spark.createDataFrame([(*row, 1, "clash") for row in rows], "lang string, text string, n int, prefix string")
    for top in (5, 10_000):
        found = collocations(docs.repartition(5), min_count=4, max_words=5, top=top)
        assert sorted(map(tuple, found.collect())) == listed_phrases(rows, 4, 5, top)


def test_no_text_no_phrases(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).collect() == []
