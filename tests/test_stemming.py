from itertools import product

from pyspark.sql.functions import col

from tallygrove.functions.stemming import stem
from tallygrove.plans.text import STEM_DICTIONARY_SQL, stem_dictionary
from tallygrove.sources.tables import SCHEMAS
from tests.comparing import assert_matches_sql
from tests.made_up_tables import write_tables

# Words and their stems under the published Porter2 rules, worked out by hand.
KNOWN_STEMS = """
    payments:payment charged:charg companies:compani running:run generously:generous skies:sky news:news
    consign:consign consigned:consign consignment:consign consistency:consist consistently:consist
    consolation:consol consolatory:consolatori console:consol consolidating:consolid consolingly:consol
    conspicuously:conspicu conspiracy:conspiraci conspirators:conspir constable:constabl constancy:constanc
    knackeries:knackeri kneeling:kneel knightly:knight knitted:knit knives:knive knocker:knocker
    ties:tie cries:cri gas:gas gaps:gap kiwis:kiwi caresses:caress focus:focus feed:feed agreed:agre
    hopping:hop hoping:hope luxuriated:luxuri cry:cri by:by say:say youth:youth saying:say sing:sing
    innings:inning proceed:proceed proceeding:proceed succeeds:succeed dying:die early:earli added:ad
    communication:communic generate:generat arsenal:arsenal rational:ration national:nation relative:relat
    demonstrative:demonstr analogies:analog controlled:control roll:roll adoption:adopt opinion:opinion
    university:univers organization:organ bank's:bank banks':bank 'tis:tis bank’s:bank’ cafés:café
"""


def test_known_stems(spark):
    expected = dict(pair.split(":") for pair in KNOWN_STEMS.split())
    words_df = spark.createDataFrame([(word,) for word in expected], "word string")
    assert dict(words_df.select("word", stem(col("word"))).collect()) == expected


def test_suffix_combinations_match_reference_sql(spark, tmp_path):
    roots = [
        "",
        "a",
        "y",
        "b",
        "ab",
        "bay",
        "hop",
        "ow",
        "tr",
        "rel",
        "contr",
        "gener",
        "commun",
        "posit",
        "éa",
        "ayy",
    ]
    suffixes = """ . at bl iz tt l ll e ee i y tional ational enc anc abl ent ization ator alism alit ful ous ive ivit
        bilit log og less alize icate icit ical ness ative er ible ant ement ism sion tion ion us ss """.split()
    endings = [
        "",
        "s",
        "es",
        "ies",
        "ed",
        "ied",
        "eed",
        "edly",
        "ing",
        "ingly",
        "y",
        "ly",
        "e",
        "ness",
        "'s",
        "al",
    ]
    words = " ".join(
        "".join(parts).replace(".", "") for parts in product(roots, suffixes, endings)
    )
    data_dir = write_tables(
        tmp_path, dict.fromkeys(SCHEMAS, ()) | {"scoring_complaints": [(1, words)]}
    )
    assert_matches_sql(stem_dictionary(spark, data_dir), STEM_DICTIONARY_SQL, data_dir)
