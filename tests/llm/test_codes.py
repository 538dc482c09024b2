"""The parts that run inside tasks, against plain versions of the same rules."""

import os
import random
import re
from array import array

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickscope.llm import bpe, decontaminate, langid, pii, simhash, suffixdedup, toxicity

RANDOM = random.Random(11)


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_automaton_encodes_and_decodes_like_the_tokenizers_library(tokenizer_path):
    codec, other = bpe.codec(bpe.read_tokenizer(tokenizer_path)), Tokenizer.from_file(tokenizer_path)
    letters = "aeinrst hTE'sé,.!1ß\n中Ⅷ٣Σ\x1c"
    texts = ["".join(RANDOM.choices(letters, k=RANDOM.randrange(60))) for _ in range(1500)]
    texts += ["", " ", "a" * 3000, "it's <|endoftext|>we'll İ ǅ", "x" * 70 + "!" * 90]
    for text in texts:
        expected, ids = other.encode(text, add_special_tokens=False), array("I", codec.encode(text))
        assert ids.tolist() == expected.ids, text
        assert codec.decode(ids) == other.decode(expected.ids, skip_special_tokens=False)


def test_base_spans_equal_plain_searches():
    patterns = (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([ -]?[0-9])+", r"\+[0-9][ ().0-9-]+[0-9]",
    )

    def holds(kind, text):
        digits = re.sub("[^0-9]", "", text)
        return (True, kind != 1 or all(int(p) < 256 for p in text.split(".")),
                12 <= len(digits) <= 19 and pii.luhn(digits), 9 <= len(digits) <= 15)[kind]

    for _ in range(20_000):
        # Made-up strings of the characters that identifiers consist of.
        text = "".join(RANDOM.choices("a.b@1-2 +3(.)%9@.\n0", k=RANDOM.randrange(50)))
        found = [(m.start(), k, m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text) if holds(k, m[0])]
        assert pii.base_spans(text) == sorted(found)


def test_anchors_bring_every_close_pair_together():
    for _ in range(300):
        a = RANDOM.getrandbits(64)
        b = a
        for bit in RANDOM.sample(range(64), RANDOM.randrange(4)):
            b ^= 1 << bit
        anchors, rows, copies = simhash.at_anchors(np.array([a, b], np.uint64))
        assert set(anchors[(rows == 0) & ~copies].tolist()) & set(anchors[(rows == 1) & copies].tolist())


def test_suffixes_come_in_order():
    for letters in ("abc", "aab"):
        text = "".join(RANDOM.choice(letters) * RANDOM.choice([1, 1, 70]) for _ in range(200)).encode()
        places = np.array(sorted(RANDOM.sample(range(len(text) - 50), 100)))
        order = suffixdedup.sorted_suffixes(np.frombuffer(text, np.uint8), places)
        strings = [text[i : i + 50] for i in order]
        assert sorted(order.tolist()) == places.tolist() and strings == sorted(strings)


def test_strings_are_equal_if_their_fifty_bytes_are():
    # Made-up strings: the second differs from the first behind its 50 bytes, the third in the last of them.
    start = bytes(range(60, 109))
    text = b"".join([start + b"aX", start + b"aY", start + b"bX"])
    found = suffixdedup.least_holders(np.frombuffer(text, np.uint8), np.array([0, 51, 102]), np.array([7, 3, 1]))
    assert found.tolist() == [3, 3, 1]


def test_anchors_do_not_depend_on_how_many_places_are_handled_at_once(monkeypatch):
    text, ends = np.random.default_rng(5).integers(97, 101, 3000).astype(np.uint8), np.array([1200, 1230, 3000])

    def by_place():
        found = suffixdedup.segments(text, ends)
        return dict(zip(suffixdedup.ranges(found.start, found.strings).tolist(), np.repeat(found.anchor, found.strings).tolist(), strict=True))

    whole = by_place()
    monkeypatch.setattr(suffixdedup, "CHUNK", 100)
    assert by_place() == whole and len(whole) == 3000 - 49 * 2 - 30


def test_passages_with_few_edits_are_found():
    # A made-up benchmark item of 120 bytes allows 9 edits.
    item = "".join(RANDOM.choices("abcdefgh ", k=120))
    finder = decontaminate.Finder(((5, item), (6, "short")), decontaminate.MAX_EDITS)
    edited = "x" + item[:30] + "y" + item[32:80] + item[83:]
    clean = "".join(RANDOM.choices("abcdefgh ", k=400))
    found = finder.find([clean.encode(), f"before {edited} after".encode(), b"", item.upper().lower().encode()])
    assert [len(x) > 0 for x in found] == [False, True, False, True]
    assert min(m.edits for m in found[1]) == 5
    assert min(m.edits for m in found[3]) == 0


def test_grammar_tells_clauses_apart():
    # Made-up sentences with one insult.
    scorer = toxicity.Scorer(("blockhead",), ("numb",), (0.0,) * 6)
    assert scorer.matches("You blockhead.")[toxicity.AIMED_INSULT] == 1
    assert scorer.matches("This is not a blockhead.")[toxicity.DENIED] == 1
    assert scorer.matches("He left. A numbskull!")[toxicity.INSULT] == 1
    # Words count wherever they stand, with a clause end where punctuation parts them.
    assert scorer.matches("plain/blockhead")[toxicity.INSULT] == scorer.matches("oh...blockhead")[toxicity.INSULT] == 1
    assert scorer.matches("you-blockhead")[toxicity.AIMED_INSULT] == scorer.matches("you 1,000 blockhead")[toxicity.AIMED_INSULT] == 1
    assert scorer.matches("you,blockhead")[toxicity.INSULT] == scorer.matches("不，blockhead。")[toxicity.INSULT] == 1
    assert scorer.matches('he said "blockhead"')[toxicity.QUOTED] == 1
    assert not any(scorer.matches("you are kind")[m] for m in toxicity.MATCHES)


def test_insults_of_a_rare_language_are_learned():
    # Made-up texts: 12 of 1,012 toxic ones are in another language, with an insult of its own.
    toxic = [f"blockhead number{'abcdefghij'[i % 10]}" for i in range(1000)] + ["menudo zopenco"] * 12
    clean = ["a plain number", "menudo número"] * 1000
    words, _ = toxicity.find_insults(toxicity.count_uses(toxic), len(toxic), toxicity.count_uses(clean), len(clean))
    assert {"blockhead", "zopenco"} <= set(words) and "menudo" not in words
    # With few clean texts to compare, six users may all be toxic by chance.
    counts = toxicity.count_uses(["seldom"] * 6 + ["blockhead"] * 994)
    assert "seldom" not in toxicity.find_insults(counts, 1000, toxicity.count_uses(["plain"] * 10), 10)[0]


def test_text_without_letters_has_no_language():
    assert langid.Classifier({"en": b"the and of with"}).classify("12 !?")[0] == langid.UNDETERMINED
    assert langid.Classifier({"en": b"the and of with"}).classify("½ ²")[0] == langid.UNDETERMINED
    assert langid.Classifier({}).classify("words")[0] == langid.UNDETERMINED
