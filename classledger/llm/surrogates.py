"""Replacing personal data in texts by surrogates.

Every e-mail address, phone number, card or account number, social security
number, IP address and person name gets a surrogate of the same type and format,
derived from its value with a secret key. The same value has the same surrogate
in all documents, different values have different ones, and no surrogate is a
value that occurs in the corpus: candidates that collide are drawn again until
none is left.

Persons are found by their titles. Given names and surnames have surrogates of
their own, and a person's names are replaced wherever they stand in the
document, so "Mrs. Anna Smith", "Mrs. Smith" and a later "Anna" stay one person.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classledger.llm.staging import let, packed, stage

# Titles that go before a name, and the gender they tell ("n": none).
TITLES = {
    "f": ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Г-жа", "г-жа", "госпожа", "κυρία"),
    "m": ("Mr", "Herr", "Monsieur", "Señor", "Г-н", "г-н", "господин", "κύριος"),
    "n": ("Dr", "Prof"),
}
# "Sr" is a Spanish title only after these words; in English it is a rank.
SR = r"(?<=(?<!\p{L})(?:[Ee]l|[Aa]l|[Dd]el|Estimado)\x20)Sr\.?\x20"
# Given names are put together from a stem, middles and an ending that tells the gender.
GIVEN_NAMES = {
    "latin": {"stem": ("Al", "Aur", "Cor", "Dom", "Em", "Flor", "Jul", "Just", "Luc", "Mar", "Mart", "Ros", "Sev", "Val", "Ver"),
              "middle": ("an", "el", "ent", "i", "ian", "in", "or"), "f": ("a", "ia"), "m": ("o", "us")},
    "cyrillic": {"stem": ("Ал", "Вал", "Вер", "Дар", "Кор", "Лид", "Мар", "Мил", "Ром", "Сев"),
                 "middle": ("ан", "ел", "ент", "ин", "ор"), "f": ("а", "ия"), "m": ("", "ий")},
    "greek": {"stem": ("Αλεξ", "Αριστ", "Δημ", "Ειρ", "Θεοδ", "Καλ", "Λεων", "Μελ", "Νικ", "Σοφ"),
              "middle": ("αν", "ελ", "ιν", "ορ", "ων"), "f": ("α", "ία"), "m": ("ης", "ος")},
}
NAME = r"\p{Lu}[\p{L}'’-]+"
STARTS = "".join(sorted({t[0] for ts in TITLES.values() for t in ts}))  # titles are tried only at these letters
TITLE = f"(?=[{STARTS}])" + r"(?:(?<!\p{L})(?:" + "|".join(t for ts in TITLES.values() for t in ts) + r")\.?\x20|" + SR + ")"
PERSON = TITLE + NAME + r"(?:\x20" + NAME + ")?"

# Types in the order in which they are tried at a place.
TYPES = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "ip": r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?!\.?[0-9])",
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "phone": r"(?<![0-9])\+[0-9]{1,3}[\x20-]?(?:\([0-9]{1,4}\)[\x20-]?)?[0-9]{2,4}(?:[\x20-]?[0-9]{2,4}){1,4}(?![0-9])"
             r"|\([0-9]{3}\)\x20?[0-9]{3}-[0-9]{4}(?![0-9])"
             r"|(?<![0-9][.-]?)[2-9][0-9]{2}([.\x20-])[2-9][0-9]{2}\1[0-9]{4}(?![.-]?[0-9])",
    "card": r"(?<![0-9A-Za-z])(?:[0-9]{13,19}|[0-9]{4}(?:[\x20-][0-9]{4}){3})(?![0-9A-Za-z])",
}
# All types but e-mail addresses, tried only at characters that can start one.
NUMBERS = "(?=[0-9+(])(?:" + "|".join(f"(?:{p})" for t, p in TYPES.items() if t != "email") + ")"
VALUE = f"(?:{TYPES['email']})|{NUMBERS}"
VALUE_OR_NAME = rf"{VALUE}|(?<!\p{{L}}){NAME}"

# Characters that stand for each other, so case, script and the look of words are kept.
ALPHABETS = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
             "аеиоу", "бвгдзклмнпрст", "АЕИОУ", "БВГДЗКЛМНПРСТ",
             "bcdfghjklmnpqrstvwxyz", "BCDFGHJKLMNPQRSTVWXYZ", "бвгдзклмнпрст", "БВГДЗКЛМНПРСТ",
             "αβγδεζηθικλμνξοπρστυφχψω", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ", "աբգդեզթիլխկհմնշոպսվտր", "ԱԲԳԴԵԶԹԻԼԽԿՀՄՆՇՈՊՍՎՏՐ",
             "BCDFGHJKLMNPQRSTVWXYZ", "bcdfghjklmnpqrstvwxyz")
LIKE = ("[0-9]", "[aeiouàáâäèéêëìíîïòóôöùúûü]", "[a-zß-ÿ]", "[AEIOUÀÁÂÄÈÉÊËÌÍÎÏÒÓÔÖÙÚÛÜ]", "[A-ZÀ-Þ]",
        "[аеёиоуыэюя]", "[а-я]", "[АЕЁИОУЫЭЮЯ]", "[А-Я]",
        # The other letters of these scripts, further scripts, and Latin letters for all that is left.
        *(rf"[\p{{Is{script}}}&&\p{{{case}}}]" for script in ("Latin", "Cyrillic", "Greek", "Armenian") for case in ("Ll", "Lu")),
        r"\p{Lu}", r"\p{L}")
DRAWS = 3  # surrogates of a value's own length that are tried before longer ones


def type_of(value: Column) -> Column:
    """The type of a detected value."""
    return reduce(lambda rest, t: F.when(value.rlike(f"^(?:{TYPES[t]})$"), F.lit(t)).otherwise(rest), reversed(TYPES), F.lit("card"))


def luhn_sum(number: Column) -> Column:
    """Check sum of a card number: every second digit from the right counts double, less 9 above 9; valid ones end in 0."""
    digits = F.split(F.reverse(F.regexp_replace(number, "[^0-9]", "")), "")
    return F.aggregate(F.transform(digits, lambda d, i: let(d.cast("int") * (1 + i % 2), lambda x: x - F.when(x > 9, 9).otherwise(0))),
                       F.lit(0), lambda total, x: total + x)


def persons_names(found: Column) -> Column:
    """The names in titled mentions, as ``value`` and ``kind`` (``given f``, ``given m`` or ``surname``)."""
    def parts(mention: Column) -> Column:
        title = F.regexp_extract(mention, r"^[\p{L}-]+", 0)
        names = F.split(F.regexp_replace(mention, r"^[\p{L}-]+\.?\x20", ""), " ")
        woman = title.isin(*TITLES["f"]) | (title.isin(*TITLES["n"]) & F.get(names, F.lit(0)).rlike("[aаяαά]$"))
        given = F.struct(F.get(names, F.lit(0)).alias("value"), F.when(woman, F.lit("given f")).otherwise(F.lit("given m")).alias("kind"))
        surname = F.struct(F.element_at(names, -1).alias("value"), F.lit("surname").alias("kind"))
        return F.when(F.size(names) > 1, F.array(given, surname)).otherwise(F.array(surname))
    return F.flatten(F.transform(found, parts))


def pick(digest: Column, place: Column, n: int | Column) -> Column:
    """A number below ``n`` from the place-th byte pair of a hex digest (which repeats after 31)."""
    return F.pmod(F.conv(F.substring(digest, F.pmod(place, F.lit(31)) * 4 + 1, F.lit(4)), 16, 10).cast("int"), n if isinstance(n, Column) else F.lit(n))


def same_format(value: Column, digest: Column) -> Column:
    """Digits and letters replaced by others of their kind; everything else stays."""
    def other(c: Column, i: Column) -> Column:
        return reduce(lambda rest, x: F.when(c.rlike(x[0]), F.substring(F.lit(x[1]), pick(digest, i, len(x[1])) + 1, F.lit(1))).otherwise(rest),
                      reversed(list(zip(LIKE, ALPHABETS))), c)
    return F.array_join(F.transform(F.split(value, ""), other), "")


def given_name(value: Column, woman: Column, digest: Column, longer: int) -> Column:
    """A given name of the value's script; for a script without names, letters of that script."""
    def drawn(script: str) -> Column:
        def one(part: str, place: int) -> Column:
            choices = GIVEN_NAMES[script][part]
            return F.get(F.array(*map(F.lit, choices)), pick(digest, F.lit(place), len(choices)))
        return F.concat(one("stem", 0), *[one("middle", 3 + i) for i in range(1 + longer)], F.when(woman, one("f", 1)).otherwise(one("m", 1)))

    other = same_format(F.concat(value, F.repeat(F.lower(F.substring(value, 1, 1)), F.lit(longer))), digest)
    return reduce(lambda rest, script: F.when(value.rlike(rf"^\p{{Is{script.title()}}}"), drawn(script)).otherwise(rest), GIVEN_NAMES, other)


def surrogate(value: Column, kind: Column, digest: Column, longer: int = 0) -> Column:
    """The surrogate that a digest gives a value, with ``longer`` characters more than its format has.

    Addresses keep their top-level domain, phone numbers their country code, card
    numbers a valid check digit, IP addresses stay valid and never get longer, and
    given names keep their gender and script.
    """
    ends = F.regexp_extract(value, r"\.[A-Za-z]+$", 0)
    code = F.regexp_extract(value, r"^\+[0-9]{1,3}(?=[\x20(-])", 0)
    octets = F.concat_ws(".", (pick(digest, F.lit(0), 222) + 1).cast("string"), *[pick(digest, F.lit(i), 256).cast("string") for i in (1, 2, 3)])
    digits = F.lit("0" * longer)
    card = let(F.regexp_replace(same_format(F.concat(value, digits), digest), "[0-9]$", "0"), lambda c: F.concat(
        F.regexp_replace(c, "0$", ""), F.pmod(-luhn_sum(c), F.lit(10)).cast("string")))
    return (
        F.when(kind == "email", F.concat(same_format(F.concat(F.lit("x" * longer), F.substring(value, F.lit(1), F.char_length(value) - F.char_length(ends))), digest), ends))
        .when(kind == "phone", F.concat(code, same_format(F.concat(F.substring(value, F.char_length(code) + 1, F.char_length(value)), digits), digest)))
        .when(kind == "ip", octets)
        .when(kind == "card", card)
        .when(kind.startswith("given"), given_name(value, kind == "given f", digest, longer))
        .when(kind == "surname", same_format(F.concat(value, F.repeat(F.lower(F.substring(value, 1, 1)), F.lit(longer))), digest))
        .otherwise(same_format(F.concat(value, digits), digest))
    )


def assign_surrogates(values: DataFrame, key: str) -> DataFrame:
    """A surrogate for each distinct ``value`` and ``kind``, all different and none of them a value itself.

    Each round draws for the values still without one. A draw that is a real
    value or already given is void, and of equal draws the smallest value keeps
    it. After ``DRAWS`` rounds each round draws longer surrogates than the one
    before, so values of a short format get one too when the format runs out.
    The number of open values is all that reaches the driver.
    """
    left, attempt, given = values, 0, None
    real = values.select(F.col("value").alias("drawn")).distinct()
    while True:
        digest = F.sha2(F.concat_ws("\n", F.lit(key), F.lit(str(attempt)), "kind", "value"), 512)
        drawn = stage(left.withColumn("digest", digest).select("value", "kind", surrogate(F.col("value"), F.col("kind"), F.col("digest"), max(0, attempt + 1 - DRAWS)).alias("drawn")), "draws")
        free = drawn.join(real, "drawn", "left_anti")
        if given is not None:
            free = free.join(given.select("drawn"), "drawn", "left_anti")
        new = free.groupBy("drawn").agg(F.min(F.struct("value", "kind")).alias("of")).select("of.*", "drawn")
        given = stage(new if given is None else given.unionByName(new), "surrogates")
        left = stage(left.join(given, ["value", "kind"], "left_anti"), "entities")
        if left.isEmpty():
            return given.select("value", "kind", F.col("drawn").alias("surrogate"))
        attempt += 1


def replace_personal_data(docs: DataFrame, key: str, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """Every document with personal data replaced in its text, and ``n_replaced``, the number of values and names replaced.

    ``key`` is the secret that surrogates derive from: the same key gives the
    same surrogates for the same corpus. A name that is a given name and a
    surname in one document counts as a given name there. Words that look like a
    titled person's name are replaced with it ("Mr White" and "White House").
    Card numbers count only with a valid check digit. Null and empty texts stay
    as they are, equal rows get equal results, an empty table gives an empty
    one, texts may have any length, and an input column named ``n_replaced`` is
    replaced.
    """
    names = [c for c in (docs.columns if keep is None else keep) if c.lower() != "n_replaced"]
    row, body = packed(docs, ("n_replaced", text), keep), F.col(text)
    personal = F.coalesce(body.rlike(NUMBERS) | body.rlike(PERSON) | (body.contains("@") & body.rlike(TYPES["email"])), F.lit(False))
    found = docs.filter(personal).select(row, body.alias("text"), persons_names(F.regexp_extract_all(body, F.lit(PERSON), F.lit(0))).alias("persons"))
    named = F.size("persons") > 0

    def by_pattern(cut) -> Column:
        return F.when(named, cut(VALUE_OR_NAME)).otherwise(cut(VALUE))

    touched = found.select(
        "row", F.array_distinct("persons").alias("persons"), by_pattern(lambda p: F.split("text", p, -1)).alias("between"),
        by_pattern(lambda p: F.regexp_extract_all("text", F.lit(p), F.lit(0))).alias("values"))
    others = F.transform(F.array_distinct(F.filter("values", lambda v: v.rlike("[0-9@]"))), lambda v: F.struct(v.alias("value"), F.lit("").alias("kind")))
    touched = touched.withColumn("entities", F.array_sort(F.concat("persons", others))).drop("persons")
    touched = stage(touched.withColumn("set", F.md5(F.to_json("entities"))), "personal-data")

    sets = touched.select("set", F.explode("entities").alias("x")).select("set", "x.*").groupBy("set", "value").agg(F.min("kind").alias("kind"))
    sets = sets.withColumn("kind", F.when(F.col("kind") == "", type_of(F.col("value"))).otherwise(F.col("kind")))
    sets = stage(sets.filter((F.col("kind") != "card") | (luhn_sum(F.col("value")) % 10 == 0)), "entity-sets")
    surrogates = assign_surrogates(stage(sets.select("value", "kind").distinct(), "entities"), key)
    maps = sets.join(surrogates, ["value", "kind"]).groupBy("set").agg(F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias("to"))

    replaced = touched.join(maps.withColumnRenamed("set", "of"), F.col("set") == F.col("of"), "left")
    new = F.transform("values", lambda v: F.col("to")[v])
    pieces = F.zip_with("between", F.arrays_zip(F.col("values").alias("old"), F.col("new").alias("new")),
                        lambda b, v: F.concat(b, F.coalesce(v["new"], v["old"], F.lit(""))))
    changed = replaced.withColumn("new", new).select("row", "new", F.array_join(pieces, "").alias("text")).select(
        *[F.col("text").alias(c) if c == text else F.col("row")[c].alias(c) for c in names],
        F.size(F.filter("new", lambda v: v.isNotNull())).cast("long").alias("n_replaced"))
    same = docs.filter(~personal).select(*names, F.lit(0).cast("long").alias("n_replaced"))
    return same.unionByName(changed)
