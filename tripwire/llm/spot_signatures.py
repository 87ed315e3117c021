"""Fingerprints from the words that follow common words.

Articles, prepositions and the like are spread evenly through running text and
rare in menus and notices. Each run of them anchors a signature: the chain of the
next content words. The set of these chains identifies a text well even if parts
of it are exchanged, and unrelated texts hardly share any.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words that anchor signatures, by language.
COMMON_WORDS = {
    "en": "a an and are as at be by for from has he in is it its of on or that the this to was were will with",
    "de": "als am auf aus bei das dem den der des die ein eine er es für im in ist mit nicht sich sie und von zu",
    "fr": "au aux avec ce ces dans de des du elle en est et il la le les leur ou par pas pour que qui se sur un une",
    "es": "al como con de del el en es la las lo los no o para pero por que se su sus un una y",
}
CHAIN = 3
#: Texts whose numbers of signatures differ by more than this factor are not compared.
LEAST_RATIO = 0.1


def signatures(text: Column) -> Column:
    """The distinct signatures of a text as sorted hashes.

    The start of a text is an anchor too, so every text with a letter or digit
    has a signature. Null and other texts have none.
    """
    common = "|".join(sorted({w for words in COMMON_WORDS.values() for w in words.split()}))
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " ")
    # A run of common words becomes one mark at the content word after it.
    marked = F.regexp_replace(F.concat(F.lit(" the "), F.trim(plain), F.lit(" ")),
                              f"(?<= )(?:(?:{common}) )++", "=")
    chains = F.regexp_extract_all(marked, F.lit(rf"=(?=([^ =]+(?: =?[^ =]+){{0,{CHAIN - 1}}}))"), F.lit(1))
    return F.sort_array(F.array_distinct(F.transform(chains, lambda c: F.xxhash64(F.translate(c, "=", "")))))


def fingerprint(signatures: Column) -> Column:
    """A set of signatures as text, 16 hexadecimal digits each; equal texts have equal ones."""
    return F.array_join(F.transform(signatures, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def length_class(signatures: Column, ratio: float = LEAST_RATIO) -> Column:
    """Sets of a similarity above ``ratio`` lie in the same or in neighbouring classes."""
    return F.floor(F.ln(F.greatest(F.size(signatures), F.lit(1))) / F.lit(-1.0) / F.ln(F.lit(ratio)) + 1e-9)


def likeness(one: Column, other: Column, ratio: float = LEAST_RATIO) -> Column:
    """The Jaccard similarity of two sets, 0 where their lengths keep it below ``ratio``.

    Two empty sets are alike; an empty and another one are not.
    """
    small, large = F.least(F.size(one), F.size(other)), F.greatest(F.size(one), F.size(other))
    common = F.size(F.array_intersect(one, other))
    return (F.when(large == 0, 1.0).when(F.abs(length_class(one, ratio) - length_class(other, ratio)) > 1, 0.0)
            .when(small < ratio * large, 0.0).otherwise(common / (small + large - common)))


def with_signatures(docs: DataFrame, text: str = "text", signature: str = "signature") -> DataFrame:
    """``docs`` with the signatures of a text column; all rows and other columns stay."""
    return docs.withColumn(signature, signatures(F.col(text)))
