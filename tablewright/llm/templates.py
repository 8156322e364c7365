"""Canonical forms of a text: its lowercased tokens, and a template with typed slots for numbers, names and units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    struct,
    when,
    zip_with,
)

from tablewright.llm.expressions import let

NUMBER, NAME, UNIT = SLOTS = ("<number>", "<name>", "<unit>")
# Matches a word, a number with its separators, or a currency, percent or degree sign.
TOKEN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++)*+|\p{N}++|[\p{Sc}%°]"

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, speed, money and proportion.
UNITS = """
    mm cm m km millimeter millimeters centimeter centimeters meter meters metre metres kilometer kilometers kilometre
    kilometres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years mph kph
    $ € £ ¥ cent cents dollar dollars euro euros yen % percent ° degree degrees
""".split()
# Words that are capitalised because they start a sentence or a question, not because they are proper nouns.
SENTENCE_OPENERS = """
    a after an and are as at before but by calculate can did do does each every find for from given he her his how i if
    in is it its of on she so suppose that the their then there these they this to was we were what when where which
    while who why with you
""".split()


def _to_template_token(token: Column, word: Column) -> Column:
    return (
        when(
            F.ascii(word).between(ord("0"), ord("9")) | word.isin(NUMBER_WORDS), NUMBER
        )
        .when(word.isin(UNITS), UNIT)
        .when((token != word) & ~word.isin(SENTENCE_OPENERS), NAME)
        .otherwise(word)
    )


def canonical_forms(text: Column) -> Column:
    """Return a struct of two equal-length arrays, ``words`` and ``template``.

    Punctuation is dropped, and a null text has no tokens.
    """
    text = coalesce(text, lit(""))
    tokens, lowercased = (
        regexp_extract_all(form, lit(TOKEN), 0) for form in (text, lower(text))
    )

    def build_forms(words: Column) -> Column:
        return struct(
            words.alias("words"),
            zip_with(tokens, words, _to_template_token).alias("template"),
        )

    return let(lowercased, build_forms)
