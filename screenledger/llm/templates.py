"""Tokenize text literally or as a template with typed placeholders for numbers, names and units."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from itertools import groupby, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenledger.llm.corpus import words

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
# Tokenization kinds. SIGNS splits on whitespace only, for texts without letters or digits.
LITERAL, TEMPLATE, SIGNS = range(3)

# Numbers written as words, in English, German, French and Spanish.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half
    null eins zehn elf zwölf dreizehn vierzehn fünfzehn sechzehn siebzehn achtzehn neunzehn
    hundert tausend millionen dutzend
    zéro un deux trois quatre cinq sept huit neuf dix onze douze treize quatorze quinze seize
    vingt vingts trente quarante cinquante soixante mille millions
    cero uno dos tres cuatro cinco seis siete ocho nueve diez once doce trece catorce quince
    veinte treinta cuarenta cincuenta sesenta setenta ochenta noventa cien ciento mil millones
""".split()
# German also forms compounds from these, such as "einundzwanzig" and "dreihundert".
_GERMAN_ONES = "ein zwei drei vier fünf sechs sieben acht neun".split()
_GERMAN_TENS = "zwanzig dreißig vierzig fünfzig sechzig siebzig achtzig neunzig".split()
_GERMAN_ENDINGS = ["", "hundert", "tausend", *(f"und{tens}" for tens in _GERMAN_TENS)]
# Units of length, mass, volume, time, speed, temperature, proportion and money, in those languages.
_UNITS = """
    inch inches foot feet ft yard yards mile miles ton tons ounce ounces oz pound pounds lb lbs
    cup cups pint pints quart quarts gallon gallons
    second seconds minute minutes min hour hours h day days week weeks month months year years
    mph kph degree degrees celsius fahrenheit percent %
    cent cents dollar dollars euro euros yen rupee rupees $ € £ ¥
    meile meilen tonne tonnen pfund sekunde sekunden minuten stunde stunden tag tage tagen woche
    wochen monat monate monaten jahr jahre jahren grad prozent
    tonnes seconde secondes heure heures jour jours semaine semaines mois ans année années degrés
    milla millas toneladas segundo segundos minuto minutos hora horas día días semana semanas mes
    meses año años grados dólares
""".split()
# Metric units, as prefixes and the bases that they combine with.
_METRIC_SYMBOLS = ["", "k", "c", "m"], "m g l s w v j hz pa".split()
_METRIC_NAMES = (
    ["", *"kilo kiló centi centí zenti milli mili milí".split()],
    "meter metre mètre metro gram gramm gramme gramo liter litre litro".split(),
    ["", "s"],
)
# Common words that are capitalised because they start a sentence, not because they are names.
_SENTENCE_STARTERS = """
    a after all an and are as at before but by calculate can did do does during each every find
    for from given he her his how if in is it its let no not now of on she since so suppose that
    the their then there these they this those to was we were what when where which while who why
    will with you your
    am berechne dann das der die eine er es im ist nach sie und welche wenn wer wie wir wo
    calculez combien dans de elle en et il la le les puis quel quelle qui si une
    calcula cuál cuántas cuánto cuántos el ella las los luego qué quién una y
""".split()
# Chinese and Japanese do not separate words with spaces, so each character is a token.
_CJK_RANGES = r"\u3005-\u30FF\u3400-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{323AF}"
_LETTER = rf"[[\p{{L}}\p{{M}}]&&[^{_CJK_RANGES}]]"
_DIGITS = r"[0-9]+(?:[.,][0-9]+)*+"


def _concat_combinations(*parts: Iterable[str]) -> list[str]:
    return ["".join(combination) for combination in product(*parts)]


@dataclass(frozen=True)
class SlotVocabulary:
    """Lowercase vocabularies of numbers, units and sentence starters (never treated as names)."""

    numbers: Collection[str] = (
        *_NUMBER_WORDS,
        *_GERMAN_TENS,
        *_concat_combinations(_GERMAN_ONES, _GERMAN_ENDINGS),
    )
    units: Collection[str] = (
        *_UNITS,
        *_concat_combinations(*_METRIC_SYMBOLS),
        *_concat_combinations(*_METRIC_NAMES),
    )
    openers: Collection[str] = tuple(_SENTENCE_STARTERS)

    def readings(self, df: DataFrame, kinds: Iterable[int]) -> DataFrame:
        """Tokenize each `text`, returning one row per text and tokenization `kind`.

        `words` holds the case-folded tokens. `reading` holds the same tokens, with placeholders
        substituted for the TEMPLATE kind.

        Folding to uppercase also equates "ß" with "SS", which folding to lowercase would not.
        """
        normalized_expr = (
            "replace(replace(array_join(folded, ' '), '-', ' '), '/', ' ')"
        )
        template = F.zip_with("tokens", "folded", self._placeholder)
        columns_by_kind = {
            LITERAL: (
                F.col("literal").alias("words"),
                F.col("literal").alias("reading"),
            ),
            TEMPLATE: (F.col("folded").alias("words"), template.alias("reading")),
            SIGNS: (words("text").alias("words"), words("text").alias("reading")),
        }
        structs = (
            F.struct(F.lit(kind).alias("kind"), *columns_by_kind[kind])
            for kind in kinds
        )
        return (
            df.withColumn(
                "tokens", F.regexp_extract_all("text", F.lit(self._token()), 0)
            )
            .withColumn("folded", F.transform("tokens", lambda token: F.upper(token)))
            .withColumn(
                "literal",
                F.expr(f"if(size(folded) = 0, folded, split({normalized_expr}, ' '))"),
            )
            .withColumn("forms", F.array(*structs))
            .select(*df.columns, F.inline_outer("forms"))
        )

    def is_opener(self, word: Column) -> Column:
        """Check whether a case-folded word is a common sentence starter."""
        return _is_in_vocabulary(word, self.openers)

    def _token(self) -> str:
        """Build the regex for a word, number or unit symbol.

        Compounds such as "Mary Jo" and "twenty-one" match as a single token.
        """
        known_word = _build_vocabulary_pattern(
            [*self.openers, *self.numbers, *self.units]
        )
        name = rf"(?=\p{{Lu}}\p{{Ll}})(?!{known_word}){_LETTER}++"
        number = _build_vocabulary_pattern(self.numbers)
        quantity = f"(?:{_DIGITS}|{number})(?:[ -]{number}|/{_DIGITS})*+"
        return (
            rf"(?! )(?:{name}(?:[ -]{name})*+|{quantity}|{_LETTER}+|[%\p{{Sc}}\p{{L}}])"
        )

    def _placeholder(self, token: Column, folded: Column) -> Column:
        """Return the token's typed placeholder, or its case-folded form if none applies."""
        first_char = F.ascii(token)
        first_word = F.substring_index(F.substring_index(folded, " ", 1), "-", 1)
        return (
            F.when(
                first_char.between(ord("0"), ord("9"))
                | _is_in_vocabulary(first_word, self.numbers),
                NUMBER,
            )
            .when(_is_in_vocabulary(folded, self.units), UNIT)
            .when(
                (first_char == F.ascii(folded))
                & (token != folded)
                & ~self.is_opener(folded),
                NAME,
            )
            .otherwise(folded)
        )


def is_slot(token: Column) -> Column:
    """Check whether a token is a placeholder."""
    return token.isin(NUMBER, NAME, UNIT)


def windows(tokenized: DataFrame, max_width: int) -> DataFrame:
    """Return a row per window of `width` tokens, with its 1-based `position` and `window_hash`."""
    n_windows = F.size("reading") - F.col("width") + 1
    # xxhash64 skips nulls. Slicing instead would allocate a new array for every window.
    hash_exprs = (
        f"if(width > {n}, hashes[position + {n - 1}], NULL)" for n in range(max_width)
    )
    return (
        tokenized.filter(n_windows >= 1)
        .withColumn("hashes", F.transform("reading", lambda token: F.xxhash64(token)))
        .withColumn("position", F.explode(F.sequence(F.lit(1), n_windows)))
        .withColumn("window_hash", F.xxhash64("kind", *map(F.expr, hash_exprs)))
    )


def _is_in_vocabulary(word: Column, vocabulary: Iterable[str]) -> Column:
    return word.isin(sorted({entry.upper() for entry in vocabulary}))


def _build_vocabulary_pattern(vocabulary: Iterable[str]) -> str:
    """Build a case-insensitive whole-word regex, structured as a trie to read each letter once."""

    def build_trie_pattern(suffixes: list[str]) -> str:
        alternatives = [
            (
                f"[{letter}{letter.upper()[0]}]{build_trie_pattern([suffix[1:] for suffix in group])}"
                if letter
                else ""
            )
            for letter, group in groupby(suffixes, lambda suffix: suffix[:1])
        ]
        return (
            alternatives[0]
            if len(alternatives) == 1
            else f"(?:{'|'.join(alternatives) or '(?!)'})"
        )

    return f"{build_trie_pattern(sorted(set(filter(str.isalpha, vocabulary))))}(?!{_LETTER})"
