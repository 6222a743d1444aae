"""The Porter (1980) suffix-stripping algorithm, as published.

M. F. Porter, "An algorithm for suffix stripping", Program 14(3), 1980. Input is
one lower-case word of any length. Letters outside a-z count as consonants, so
words in other scripts match no suffix and stay as they are.
"""

from __future__ import annotations

_VOWELS = frozenset("aeiou")


def _consonants(word: str) -> list[bool]:
    """For each letter whether it is a consonant; y is one unless it follows one."""
    out: list[bool] = []
    for ch in word:
        out.append(ch not in _VOWELS and not (ch == "y" and out and out[-1]))
    return out


def _measure(stem: str) -> int:
    """m in [C](VC)^m[V]."""
    kinds = _consonants(stem)
    return sum(after and not before for before, after in zip(kinds, kinds[1:]))


def _has_vowel(stem: str) -> bool:
    return not all(_consonants(stem))


def _double_consonant(word: str) -> bool:
    return len(word) >= 2 and word[-1] == word[-2] and _consonants(word)[-1]


def _cvc(word: str) -> bool:
    """Ends consonant-vowel-consonant, the last not w, x or y."""
    return _consonants(word)[-3:] == [True, False, True] and word[-1] not in "wxy"


# Suffix rules of steps 2, 3 and 4 of the paper, in its order.
STEP2 = [("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
         ("izer", "ize"), ("abli", "able"), ("alli", "al"), ("entli", "ent"), ("eli", "e"),
         ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"), ("ator", "ate"),
         ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"), ("ousness", "ous"),
         ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble")]
STEP3 = [("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"), ("ical", "ic"),
         ("ful", ""), ("ness", "")]
STEP4 = ["al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment", "ent",
         "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize"]


def _longest(word: str, suffixes) -> str | None:
    best = None
    for s in suffixes:
        if word.endswith(s) and (best is None or len(s) > len(best)):
            best = s
    return best


def _step1a(w: str) -> str:
    if w.endswith("sses"):
        return w[:-2]
    if w.endswith("ies"):
        return w[:-2]
    if w.endswith("ss"):
        return w
    if w.endswith("s"):
        return w[:-1]
    return w


def _step1b(w: str) -> str:
    if w.endswith("eed"):
        return w[:-1] if _measure(w[:-3]) > 0 else w
    for suffix in ("ed", "ing"):
        if w.endswith(suffix):
            stem = w[: -len(suffix)]
            if not _has_vowel(stem):
                return w
            if stem.endswith(("at", "bl", "iz")):
                return stem + "e"
            if _double_consonant(stem) and stem[-1] not in "lsz":
                return stem[:-1]
            if _measure(stem) == 1 and _cvc(stem):
                return stem + "e"
            return stem
    return w


def _step1c(w: str) -> str:
    if w.endswith("y") and _has_vowel(w[:-1]):
        return w[:-1] + "i"
    return w


def _replace(w: str, rules, min_m: int) -> str:
    suffix = _longest(w, [s for s, _ in rules])
    if suffix is None:
        return w
    stem = w[: -len(suffix)]
    if _measure(stem) > min_m:
        return stem + dict(rules)[suffix]
    return w


def _step4(w: str) -> str:
    suffix = _longest(w, STEP4)
    if suffix is None:
        return w
    stem = w[: -len(suffix)]
    if _measure(stem) <= 1:
        return w
    if suffix == "ion" and not stem.endswith(("s", "t")):
        return w
    return stem


def _step5(w: str) -> str:
    if w.endswith("e"):
        stem = w[:-1]
        m = _measure(stem)
        if m > 1 or (m == 1 and not _cvc(stem)):
            w = stem
    if _measure(w) > 1 and _double_consonant(w) and w.endswith("l"):
        w = w[:-1]
    return w


def stem(word: str) -> str:
    """Porter stem of one lower-case word."""
    w = _step1a(word)
    w = _step1b(w)
    w = _step1c(w)
    w = _replace(w, STEP2, 0)
    w = _replace(w, STEP3, 0)
    w = _step4(w)
    return _step5(w)
