"""License phrases and notices in texts. All texts but the notices are made up for the tests."""

from __future__ import annotations

import random
import re

from helpers import documents, prose

from wardlens.llm.license_scan import CHUNK, find_licenses, words_of
from wardlens.llm.license_texts import NOTICES, PHRASES
from wardlens.llm.suffix_automaton import SuffixAutomaton


def test_matching_statistics_against_all_runs():
    rng = random.Random(1)
    for _ in range(200):
        sequences = [[bytes([97 + rng.randrange(3)]) for _ in range(rng.randrange(1, 9))] for _ in range(rng.randrange(1, 5))]
        places: dict[tuple, dict[int, int]] = {}
        for number, words in enumerate(sequences):
            for end in range(len(words), 0, -1):
                for start in range(end):
                    places.setdefault(tuple(words[start:end]), {})[number] = end
        text = [bytes([97 + rng.randrange(4)]) for _ in range(30)]
        automaton = SuffixAutomaton(sequences)
        found = {p: (s, n) for p, s, n in automaton.read((k, w) for k, w in enumerate(text) if w in automaton.vocabulary)}
        for place in range(len(text)):
            longest = max(n for n in range(place + 2) if not n or tuple(text[place - n + 1 : place + 1]) in places)
            state, length = found.get(place, (0, 0))
            assert length == longest
            if length:
                assert automaton.places[state] == places[tuple(text[place - length + 1 : place + 1])]
                ending = {k for k, s in enumerate(sequences) if len(s) <= place + 1 and text[place - len(s) + 1 : place + 1] == s}
                assert {k for k in automaton.ending[state] if len(sequences[k]) <= length} == ending


def test_words():
    rng = random.Random(2)
    for _ in range(300):
        text = "".join(rng.choice("aZ09 \t\x00-_.éİß中\x7f\x80{`@[") for _ in range(40))
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        assert [w.decode() for w in words_of(text)] == re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def found(spark, texts, **settings):
    rows = find_licenses(documents(spark, texts), **settings).orderBy("doc_id").collect()
    return [(r.n_words, [(p.label, p.first) for p in r.phrases], [(n.label, n.first, n.last, n.share) for n in r.notices]) for r in rows]


def test_every_place_of_a_phrase(spark):
    texts = ["MIT-license, mit\nLicense x apache license General public license.", "mit licenses", "emit license", None, "", "license mit"]
    assert found(spark, texts) == [(10, [("mit", 0), ("mit", 2), ("apache", 5), ("gpl", 7)], []), (2, [], []), (2, [], []), (0, [], []), (0, [], []), (2, [], [])]


def test_each_notice_is_known_whole_and_with_changes(spark):
    rng = random.Random(3)
    whole = [f"{prose(k)} {text} {prose(k + 1)}" for k, (_, text) in enumerate(NOTICES)]
    for (label, text), (_, _, notices) in zip(NOTICES, found(spark, whole)):
        assert notices == [(label, 120, 119 + len(words_of(text)), 1.0)]
    changed, labels = [], []
    for label, text in NOTICES:
        words = text.split()
        if len(words) > 40:
            for place in range(9, len(words), 15):
                words[place] = f"other{rng.randrange(9)}"
            changed.append(" ".join(words))
            labels.append(label)
    assert [[n[0] for n in notices] for _, _, notices in found(spark, changed)] == [[label] for label in labels]


def test_half_a_notice_is_no_notice(spark):
    assert [notices for _, _, notices in found(spark, [" ".join(text.split()[: len(text.split()) // 2]) for _, text in NOTICES[:5]])] == [[]] * 5


def test_long_texts_and_places_at_the_edges_of_chunks(spark):
    filler = "word " * (CHUNK // 5 - 1)
    text = f"{filler}mit license {filler}x apache license"
    count = len(text.split())
    assert found(spark, [text, "mit license " * 30_000]) == [
        (count, [("mit", CHUNK // 5 - 1), ("apache", count - 2)], []),
        (60_000, [("mit", 2 * k) for k in range(30_000)], []),
    ]


def test_own_phrases_and_columns_kept(spark):
    df = find_licenses(documents(spark, ["Only for Testing"]), phrases={"for testing": "test"}, notices=[])
    row = df.first()
    assert row.phrases[0].label == "test" and row.phrases[0].first == 1 and row.removed == "x"
    assert df.columns[:7] == documents(spark, []).columns
    assert set(PHRASES.values()) <= {label for label, _ in NOTICES}
    assert find_licenses(documents(spark, [])).count() == 0
