"""Replace PII with format-preserving pseudonyms, using only column expressions and no shuffle.

Email addresses, phone, card, bank account and social security numbers, IPv4 addresses and dates are validated and
then mapped to another valid value of the same format by a keyed permutation. The mapping is deterministic across
documents and one-to-one, so records remain linkable. Anyone with the key can reverse it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadra.llm.documents import unique_column_name
from quadra.llm.feistel import FeistelCipher
from quadra.llm.personal_formats import EMAIL_FORMAT, PiiFormat, build_number_formats
from quadra.schema import InputError

# A number or date must not be part of a word or of a longer dotted number. A date may be followed by an ISO 8601 time.
NUMBER_START_PATTERN = r"(?=[\dA-Z+(])(?<!\w)(?<!\d\.)"
NUMBER_END_PATTERN = r"(?:(?!\w|\.\d)|(?=T\d\d:))"


def pseudonymize(
    docs: DataFrame,
    key: str,
    report_col: str = "pseudonyms",
    day_first: bool = False,
    restore: bool = False,
) -> DataFrame:
    """Pseudonymize PII in ``text``, and list the ``kind`` and new ``value`` of each replacement in ``report_col``.

    All rows and other columns are preserved, except that an existing ``report_col`` is overwritten. Null and empty
    texts and matches that fail validation are left unchanged. With ``restore``, the same key recovers the original
    values. A digest of the key appears in the query plan, so event logs must be protected like the key itself.
    """
    if not key:
        raise InputError("Pseudonyms need a key")
    number_formats = build_number_formats(day_first)
    pattern = f"{EMAIL_FORMAT.pattern}|{NUMBER_START_PATTERN}(?:{'|'.join(pii_format.pattern for pii_format in number_formats)}){NUMBER_END_PATTERN}"
    cipher = FeistelCipher(key, restore)
    text = F.col("text")
    matches_col = unique_column_name(docs, "_found")

    # Every format contains a digit or an @, so this cheap prefilter lets most texts skip the full regex.
    matches = F.when(
        text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(pattern), 0)
    ).otherwise(F.array())
    matched_df = docs.withColumn(
        matches_col,
        F.transform(
            matches,
            lambda value: _pseudonymize_match(
                value, [EMAIL_FORMAT, *number_formats], cipher
            ),
        ),
    )

    def append_replacement(preceding_text: Column, match: Column) -> Column:
        return F.concat(
            preceding_text,
            F.coalesce(match["pseudonym"]["value"], match["original"], F.lit("")),
        )

    rewritten_text = F.array_join(
        F.zip_with(F.split(text, pattern), matches_col, append_replacement), ""
    )
    return matched_df.withColumns(
        {
            "text": F.when(F.size(matches_col) > 0, rewritten_text).otherwise(text),
            report_col: F.filter(
                F.col(matches_col)["pseudonym"],
                lambda pseudonym: pseudonym["value"].isNotNull(),
            ),
        }
    ).drop(matches_col)


def _pseudonymize_match(
    value: Column, formats: Sequence[PiiFormat], cipher: FeistelCipher
) -> Column:
    """Return a struct of the original value and its pseudonym, using the first format that matches it in full."""
    cases = [
        F.when(
            value.rlike(f"^(?:{pii_format.pattern})$"),
            F.struct(
                F.lit(pii_format.kind).alias("kind"),
                pii_format.rewrite(value, cipher).alias("value"),
            ),
        )
        for pii_format in formats
    ]
    return F.struct(value.alias("original"), F.coalesce(*cases).alias("pseudonym"))
