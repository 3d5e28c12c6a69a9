"""The classic English Snowball stemmer (Porter2, M. F. Porter 2001) as a single column expression.

The algorithm is implemented as a sequence of regex rewrites. Each references its input once, so the
expression does not grow when Catalyst inlines it. Two characters that never occur in a token serve as
markers: a space precedes the suffix matched by a step, and a trailing ``!`` excludes a word from the
remaining steps. ``Y`` is a ``y`` that acts as a consonant.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    length,
    regexp_replace,
    split,
    transform,
    translate,
    when,
)

from tallygrove.functions.literals import lookup_by_key

type _Rewrite = tuple[str, str]

# The algorithm's whole-word exceptions and their stems.
_IRREGULAR_STEMS = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
    **{
        word: word
        for word in ("sky", "news", "howe", "atlas", "cosmos", "bias", "andes")
    },
}
# Words that are not stemmed further once the plural suffix is removed.
_INVARIANT_WORDS = "inning|outing|canning|herring|earring|proceed|exceed|succeed"

# Suffix replacements for steps 2 and 3, and the suffixes removed in step 4.
_STEP_2 = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer": "ize",
    "ization": "ize",
    "ational": "ate",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "aliti": "al",
    "alli": "al",
    "fulness": "ful",
    "ousli": "ous",
    "ousness": "ous",
    "iveness": "ive",
    "iviti": "ive",
    "biliti": "ble",
    "bli": "ble",
    "ogi": "og",
    "fulli": "ful",
    "lessli": "less",
    "li": "",
}
_STEP_3 = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate": "ic",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
_STEP_4 = "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion".split()
# Suffixes that only match when preceded by one of these letters.
_REQUIRED_PRECEDING_CHARS = {"ogi": "l", "li": "cdeghkmnrt", "ion": "st"}

_V = "[aeiouy]"
_C = "[^aeiouy ]"
_UP_TO_VOWEL = f"{_C}*+{_V}"
_SYLLABLE = f"{_C}*+{_V}++{_C}"
_UP_TO_R1 = f"(?>gener|commun|arsen|{_SYLLABLE})"
_UP_TO_R2 = _UP_TO_R1 + _SYLLABLE
_ENDS_IN_SHORT_SYLLABLE = f"(?:{_V}{_C}|.*{_C}{_V}[^aeiouywxY ])"


def _longest_suffix_pattern(suffixes: Collection[str]) -> str:
    """Build a regex that matches one of the suffixes only if no longer one also matches."""

    def build_suffix_pattern(suffix: str) -> str:
        longer = [
            other for other in suffixes if other != suffix and other.endswith(suffix)
        ]
        lookbehind = (
            f"(?<=[{_REQUIRED_PRECEDING_CHARS[suffix]}]{suffix})"
            if suffix in _REQUIRED_PRECEDING_CHARS
            else ""
        )
        return suffix + lookbehind + "".join(f"(?<!{other})" for other in longer)

    return "|".join(map(build_suffix_pattern, suffixes))


_STEP_1: list[_Rewrite] = [
    (f"^'?y|({_V})y", "$1Y"),
    # Possessives and plurals.
    ("^'|'(?:s'?)?$", ""),
    (f"^(?:(.*ss)es|(.{{2,}}i)e[ds]|(.?ie)[ds]|({_UP_TO_VOWEL}.*[^us])s)$", "$1$2$3$4"),
    (f"^(?:{_INVARIANT_WORDS})$", "$0!"),
    # Handle -eed, -ed and -ing, then restore a trailing e or undouble the final consonant.
    (f"^(?:({_UP_TO_R1}.*ee)d|({_UP_TO_VOWEL}.*)(?:ed(?<!eed)|ing))(?:ly)?$", "$1$2 "),
    (
        f"^(?=[^ ]*+ )(.*(?:at|bl|iz)|(?={_UP_TO_R1} ){_ENDS_IN_SHORT_SYLLABLE}) $",
        "$1e",
    ),
    (r"(?:([bdfgmnprt])\1)? $", "$1"),
    # Replace a trailing y with i after a consonant.
    (f"^(.+{_C})[yY]$", "$1i"),
]
_MARK_STEP_2: _Rewrite = (
    f"^({_UP_TO_R1}.*?)({_longest_suffix_pattern(_STEP_2)})$",
    "$1 $2",
)
_MARK_STEP_3: _Rewrite = (
    f"^(?:({_UP_TO_R2}.*)ative|({_UP_TO_R1}.*?)({_longest_suffix_pattern(_STEP_3)}))$",
    "$1$2 $3",
)
_STEPS_4_AND_5: list[_Rewrite] = [
    (f"^({_UP_TO_R2}.*?)(?:{_longest_suffix_pattern(_STEP_4)})$", "$1"),
    # Remove a trailing e, or the second l of a trailing ll.
    (
        f"^(?:({_UP_TO_R2}.*)(?:e|l(?<=ll))|(?!{_ENDS_IN_SHORT_SYLLABLE}e$)({_UP_TO_R1}.*)e)$",
        "$1$2",
    ),
]


def _apply_rewrites(word: Column, *rewrites: _Rewrite) -> Column:
    for pattern, replacement in rewrites:
        word = regexp_replace(word, pattern, replacement)
    return word


def _replace_marked_suffix(word: Column, replacements: Mapping[str, str]) -> Column:
    def replace_part(part: Column, index: Column) -> Column:
        return when(index == 0, part).otherwise(lookup_by_key(replacements, part))

    return array_join(transform(split(word, " "), replace_part), "")


def stem(word: Column) -> Column:
    """Return the stem of a lowercase token. Characters outside a-z are treated as consonants.

    Stemming takes a few microseconds per word, so the operators apply it to distinct words rather than every token.
    """
    stemmed = _replace_marked_suffix(
        _apply_rewrites(word, *_STEP_1, _MARK_STEP_2), _STEP_2
    )
    stemmed = _replace_marked_suffix(_apply_rewrites(stemmed, _MARK_STEP_3), _STEP_3)
    stemmed = translate(_apply_rewrites(stemmed, *_STEPS_4_AND_5), "Y!", "y")
    return when(length(word) <= 2, word).otherwise(
        coalesce(lookup_by_key(_IRREGULAR_STEMS, word), stemmed)
    )
