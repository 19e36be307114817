"""Surrogates for personal data: each detected entity gets a keyed replacement of the same kind and format.

E-mail addresses, phone numbers, IP addresses, card numbers, access tokens and titled names are found in the
text. Every letter and digit is replaced by one that a keyed digest picks among its like (vowel or consonant,
case, script), so a replacement looks like the original. Titles, and the last letter of a name, stay, as
both carry gender; so do country codes and top-level domains. One entity has one replacement everywhere,
name parts keep theirs in longer and shorter forms of a name, and numbers in every way of writing them.
Replacements that would meet each other or a real entity are drawn again, part by part.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilang.sources.tables import stored

TITLE = r"(?:Mrs?|Ms|Miss|Herrn?|Frau|Monsieur|Madame|Mme|Señora?|Sra?|Господин|Госпожа)\.?"
KINDS = {
    "email": r"(?<![\w.+-])[\w.+-]++@(?:[\w-]+\.)+\w+",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "phone": r"(?<![\w+])\+\d{1,3}[ -]?\(?\d{2,4}\)?[ -]?\d{3}[ -]?\d{3,4}(?!\d)",
    "card": r"(?<!\d)(?:\d{4}[ -]?){3}\d{4}(?!\d)",
    "token": r"(?<!\w)(?:[0-9a-f]{40}|[0-9A-F]{40})(?!\w)",
    "name": rf"(?<!\w){TITLE} \p{{Lu}}\p{{Ll}}+(?: \p{{Lu}}\p{{Ll}}+)?",
}
ANY = "(?U)" + "|".join(KINDS.values())

# Characters that may stand for each other; other letters become Latin consonants, other digits 0 to 9.
LIKE = (
    "0123456789", "bcdfghjklmnpqrstvwxyz", "aeiou", "áéíóú", "àèìòù", "äöü", "âêîôû",
    "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ",
)
HEX = ("0123456789", "abcdef")
COUNTRY = r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-689]\d\d)?"


def _replaced(text: Column, seed: Column, like: tuple[str, ...]) -> Column:
    """Replace each letter and digit by one of its group that the digest of ``seed`` picks."""
    groups = [own for group in like for own in dict.fromkeys((group, group.upper()))]
    known = "".join(groups)
    starts = F.lit([known.index(own) for own in groups for _ in own])
    sizes = F.lit([len(own) for own in groups for _ in own])

    def pick(digest: Column, char: Column, at: Column) -> Column:
        number = F.conv(F.substring(digest, at % 63 * 2 + 1, F.lit(2)), 16, 10).cast("int")
        other = F.when(char.rlike(r"\p{Nd}"), F.lit("0")).when(char.rlike(r"\p{Lu}"), F.lit("B")).when(
            char.rlike(r"\p{L}"), F.lit("b")
        )
        place = F.instr(F.lit(known), F.when(F.instr(F.lit(known), char) > 0, char).otherwise(other)) - 1
        new = F.substring(F.lit(known), F.get(starts, place) + number % F.get(sizes, place) + 1, F.lit(1))
        return F.when(char == "", char).otherwise(F.coalesce(new, char))

    digests = F.array(F.sha2(seed, 512))
    return F.array_join(F.flatten(F.transform(
        digests, lambda digest: F.transform(F.split(text, ""), lambda char, at: pick(digest, char, at))
    )), "")


def parts(entity: Column) -> Column:
    """What is replaced in an entity: each name, the digits of a number, an address without its top-level domain."""
    return (
        F.when(F.instr(entity, "@") > 0, F.array(F.regexp_replace(entity, r"(?U)\.\w+$", "")))
        .when(entity.startswith("+"), F.array(F.concat(F.lit("+"), F.regexp_replace(entity, r"(?U)\D", ""))))
        .when(entity.rlike(r"(?U)^[\d -]+$"), F.array(F.regexp_replace(entity, r"(?U)\D", "")))
        .when(entity.rlike(r"(?U)^[\d.]+$|^[0-9a-fA-F]{40}$"), F.array(entity))
        .otherwise(F.slice(F.split(entity, " "), 2, 2))
    )


def replacement(part: Column, key: str, attempt: Column) -> Column:
    """The replacement of one part; upper and lower case are replaced alike.

    The first two attempts keep the length. Each later one is a character longer, or takes any number up to 255
    in IP addresses, so that free replacements never run out.
    """
    seed = F.concat_ws("|", F.lit(key), attempt.cast("string"), F.lower(part))
    wider = F.substring(F.sha2(F.concat(seed, F.lit("|wider")), 512), F.lit(1), F.greatest(attempt - 1, F.lit(0)))
    digits, letters = F.translate(wider, "abcdef", "012345"), F.translate(wider, "0123456789abcdef", "aeiouaeioulmnrst")
    octets = F.transform(F.split(part, r"\."), lambda own, at: F.when(
        attempt > 1, F.pmod(F.xxhash64(seed, at), F.lit(256))
    ).when(F.length(own) == 3, 100 + F.pmod(F.xxhash64(seed, at), F.lit(156))).when(
        F.length(own) == 2, 10 + F.pmod(F.xxhash64(seed, at), F.lit(90))
    ).otherwise(F.pmod(F.xxhash64(seed, at), F.lit(10))).cast("string"))
    country = F.regexp_extract(part, COUNTRY, 0)
    number = F.substring(part, F.length(country) + 1, F.length(part))
    return (
        F.when(F.instr(part, "@") > 0, F.concat(_replaced(part, seed, LIKE), digits))
        .when(part.startswith("+"), F.concat(country, _replaced(number, seed, LIKE), digits))
        .when(part.rlike(r"(?U)^\d+(\.\d+){3}$"), F.array_join(octets, "."))
        .when(part.rlike(r"^[0-9a-fA-F]{40}$"), F.concat(_replaced(part, seed, HEX), digits))
        .when(part.rlike(r"(?U)^\d+$"), F.concat(_replaced(part, seed, LIKE), digits))
        .otherwise(F.concat(
            _replaced(F.substring(part, F.lit(1), F.length(part) - 1), seed, LIKE), letters, F.right(part, F.lit(1))
        ))
    )


def surrogate(entity: Column, key: str, attempt: Callable[[Column], Column]) -> Column:
    """``entity`` as written, with its parts replaced; ``attempt`` gives the attempt to use for a part."""
    new = F.transform(parts(entity), lambda part: replacement(part, key, attempt(part)))
    digits = F.split(F.regexp_replace(F.get(new, F.lit(0)), r"^\+", ""), "")
    number = F.zip_with(F.split(entity, r"(?U)\d"), digits, lambda between, digit: F.concat(
        F.coalesce(between, F.lit("")), F.coalesce(digit, F.lit(""))
    ))
    return (
        F.when(F.instr(entity, "@") > 0, F.concat(F.get(new, F.lit(0)), F.regexp_extract(entity, r"(?U)\.\w+$", 0)))
        .when(entity.rlike(r"(?U)^\+|^[\d -]+$"), F.array_join(number, ""))
        .when(entity.rlike(r"(?U)^[\d.]+$|^[0-9a-fA-F]{40}$"), F.get(new, F.lit(0)))
        .otherwise(F.concat(F.substring_index(entity, " ", 1), F.lit(" "), F.array_join(new, " ")))
    )


def redrawn(found: DataFrame, key: str) -> DataFrame:
    """The parts (``part``, in lower case) whose first replacements clash, with the ``attempt`` to use.

    A replacement clashes when another part has it too, or when it is a part itself. The first part in order
    keeps it, the others draw again, until all are distinct.
    """
    known = found.select(F.col("part").alias("real"))
    drawn = found.select("part", F.lit(0).alias("attempt"))
    while True:
        new = F.lower(replacement(F.col("part"), key, F.col("attempt")))
        drawn = stored(drawn.select("part", "attempt", new.alias("new")), "surrogates")
        first = drawn.groupBy("new").agg(F.min("part").alias("owner"), F.count(F.lit(1)).alias("n")).filter("n > 1")
        clashes = drawn.join(first, "new").filter("part != owner").select("part").union(
            drawn.join(known, F.col("new") == F.col("real"), "left_semi").select("part")
        ).distinct()
        clashes = stored(clashes, "surrogate-clashes")
        if clashes.isEmpty():
            return drawn.filter("attempt > 0").select("part", "attempt")
        again = clashes.select("part", F.lit(1).alias("more"))
        drawn = drawn.join(again, "part", "left").withColumn("attempt", F.col("attempt") + F.coalesce("more", F.lit(0)))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every entity in ``text`` replaced, plus ``n_replaced``.

    Needs doc_id and text. Texts without entities, empty and null texts are unchanged. The same ``key`` gives
    the same replacements in every run over the same documents.
    """
    found = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(ANY), F.lit(0))).alias("entity"))
    found = found.select("doc_id", F.explode(parts(F.col("entity"))).alias("part"))
    found = stored(found.withColumn("part", F.lower("part")).distinct(), "entity-parts")
    again = redrawn(stored(found.select("part").distinct(), "distinct-parts"), key)
    again = stored(
        found.join(again, "part").groupBy(F.col("doc_id").alias("_doc")).agg(
            F.map_from_entries(F.collect_set(F.struct("part", "attempt"))).alias("_attempts")
        ),
        "redrawn",
    )
    out = docs.join(again, F.col("doc_id").eqNullSafe(F.col("_doc")), "left").withColumns({
        "_found": F.regexp_extract_all("text", F.lit(ANY), F.lit(0)), "_between": F.split("text", ANY),
    })
    attempt = lambda part: F.coalesce(F.element_at("_attempts", F.lower(part)), F.lit(0))
    new = F.transform("_found", lambda entity: surrogate(entity, key, attempt))
    text = F.array_join(F.flatten(F.zip_with(
        "_between", new, lambda before, entity: F.array(before, F.coalesce(entity, F.lit("")))
    )), "")
    return out.withColumns({
        "text": F.when(F.size("_found") > 0, text).otherwise(F.col("text")),
        "n_replaced": F.coalesce(F.size("_found"), F.lit(0)),
    }).select(*[name for name in docs.columns if name != "n_replaced"], "n_replaced")
