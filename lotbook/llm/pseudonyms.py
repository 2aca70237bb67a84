"""Format-preserving pseudonymization of PII using only built-in Spark functions.

Pseudonyms are deterministic given the value and the key. Equal values therefore stay linkable across
documents and runs, distinct values stay distinct, and no mapping table or shuffle is needed.
Anyone with the key can reverse the pseudonymization, as can anyone with access to the query plan, which
contains secrets derived from the key. Treat both as being as sensitive as the original texts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotbook.llm.feistel import FeistelCipher, let
from lotbook.llm.personal_formats import PII_FORMATS
from lotbook.llm.rows import unique_column_name

# A match must not be part of a longer word or dotted number, but a date may be followed by T and a time.
_LEFT_BOUNDARY = r"(?<![A-Za-z\d])(?<!\d\.)"
_RIGHT_BOUNDARY = r"(?:(?![A-Za-z\d])(?!\.\d)|(?=T\d\d:))"
_REPLACED_TYPE = "array<struct<kind: string, pseudonym: string>>"


def _replace_pii(text: Column, cipher: FeistelCipher, kinds: Sequence[str]) -> Column:
    """Return a struct of the rewritten ``text`` and ``replaced``, the array of replacements made."""
    formats = {kind: fmt for kind, fmt in PII_FORMATS.items() if kind in kinds}
    pattern = f"{_LEFT_BOUNDARY}(?:{'|'.join(fmt.pattern for fmt in formats.values())}){_RIGHT_BOUNDARY}"

    def build_replacement(candidate: Column) -> Column:
        branches = [
            F.when(
                candidate.rlike(f"^(?:{fmt.pattern})$"),
                F.struct(
                    F.lit(kind).alias("kind"),
                    fmt.pseudonym(cipher, candidate).alias("pseudonym"),
                ),
            )
            for kind, fmt in formats.items()
        ]
        return F.coalesce(*branches)

    def apply_replacements(candidates: Column, replacements: Column) -> Column:
        values = F.zip_with(
            candidates,
            replacements,
            lambda original, replacement: F.coalesce(
                replacement["pseudonym"], original
            ),
        )
        parts = F.zip_with(
            F.split(text, pattern),
            values,
            lambda segment, value: F.concat_ws("", segment, value),
        )
        replaced = F.filter(
            replacements, lambda replacement: replacement["pseudonym"].isNotNull()
        )
        return F.struct(
            F.array_join(parts, "").alias("text"), replaced.alias("replaced")
        )

    def rewrite_text(candidates: Column) -> Column:
        changed = let(
            F.transform(candidates, build_replacement),
            lambda replacements: apply_replacements(candidates, replacements),
        )
        unchanged = F.struct(
            text.alias("text"), F.array().cast(_REPLACED_TYPE).alias("replaced")
        )
        return F.when(F.size(candidates) > 0, changed).otherwise(unchanged)

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), rewrite_text)


def _apply_cipher(
    docs: DataFrame, cipher: FeistelCipher, kinds: Sequence[str]
) -> DataFrame:
    if not cipher.key:
        raise ValueError("the key must not be empty")
    if not kinds or set(kinds) - set(PII_FORMATS):
        raise ValueError(f"kinds must be some of {list(PII_FORMATS)}")
    result_col = unique_column_name(docs, "_result")
    # Exploding a single-element array stops Catalyst from inlining the expression downstream. It would be
    # evaluated twice in a filter, and Spark cannot plan it as an argument to a Python UDF.
    rewritten = docs.withColumn(
        result_col,
        F.explode(F.array(_replace_pii(F.col("text").cast("string"), cipher, kinds))),
    )
    return rewritten.withColumns(
        {name: F.col(result_col)[name] for name in ("text", "replaced")}
    ).drop(result_col)


def pseudonymize(
    docs: DataFrame, key: str, kinds: Sequence[str] = tuple(PII_FORMATS)
) -> DataFrame:
    """Pseudonymize PII in ``text`` and add ``replaced``: the ``kind`` and ``pseudonym`` of each value, in order.

    Surrounding text and candidates that fail validation, such as a card number with a wrong check digit,
    are left unchanged. Null text stays null, with no replacements. All rows are preserved, including
    duplicates, and an existing ``replaced`` column is overwritten.
    """
    return _apply_cipher(docs, FeistelCipher(key), kinds)


def restore(
    docs: DataFrame, key: str, kinds: Sequence[str] = tuple(PII_FORMATS)
) -> DataFrame:
    """Reverse ``pseudonymize``; ``replaced`` then lists the original values.

    A date is restored in the first format its pseudonym matches, which may zero-pad it or abbreviate the month.
    """
    return _apply_cipher(docs, FeistelCipher(key, inverse=True), kinds)
