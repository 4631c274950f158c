"""Replace personal data in texts by format-preserving pseudonyms.

Phone numbers, card numbers, e-mail addresses, IPv4 addresses, dates and
credentials are found by their form and validated where the form has a rule.
A keyed Feistel network permutes each value within its own format: digits
stay digits, letters stay letters, a card number keeps a right check digit, a date
stays a date.  The same key gives equal values equal pseudonyms, so they stay
linked across documents, and different values stay different.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table

LOCAL_PHONE = r"\(?[2-9]\d{2}\)?[ .-][2-9]\d{2}[ .-]\d{4}(?!\w)"
#: The end of a credential's name, up to its value.
SECRET_NAME = r"""(?i:passw(?:or)?d|secret(?:[_-]?access)?(?:[_-]?key)?|token|api[_-]?key)\\?["']?[ \t]*[=:][ \t]*"""
#: Java patterns of what is replaced, tried in this order at each place of a text.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+",
    "secret": SECRET_NAME + r"""(?:"(?!")[^\n]*?(?<!(?<!\\)\\)"|'(?!')[^\n]*?(?<!(?<!\\)\\)'|["']?[^\s"']\S{5,}(?<![,.;:!?)\]}"']))""",
    "access_key": r"\bAKIA[0-9A-Z]{16}\b",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,3}(?!\w)|(?<![\w(])" + LOCAL_PHONE,
    "date": r"(?<![\w-])\d{4}-\d{2}-\d{2}(?![\w-])|(?<![\w./-])(?:\d{1,2}\.\d{1,2}\.|\d{1,2}/\d{1,2}/)\d{4}(?![\w/-]|\.\d)",
    "address": r"(?<![\w.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\.?\w)",
    "card": rf"(?<![\w-])\d(?:(?: (?!{LOCAL_PHONE})|-)?\d){{12,18}}(?![\w-])(?:[ -]\d{{4,6}}(?![\w-])){{0,99}}",
}
#: How card numbers are mostly written.
USUAL_CARD = r"^(?:[2-6]\d{3}([ -]?)\d{4}\1\d{4}\1\d{4}|3\d{3}([ -]?)\d{6}\2\d{4,5})$"
ANY = "|".join(PATTERNS.values())
ROUNDS = 8
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Dates move within blocks of 270 x 270 days, counted from 1900-01-01; this block ends in August 2099.
DATE_SIDE = 270
FIRST_DAY = "DATE'1900-01-01'"


def _is(kind: str, value: Column) -> Column:
    return value.rlike(f"^(?:{PATTERNS[kind]})$")


def _is_card(value: Column) -> Column:
    digits = F.regexp_replace(value, r"\D", "")
    return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)


def _month_first(value: Column) -> Column:
    """Whether a dotted or slashed date can only be read with its month first."""
    return F.lpad(F.split_part(F.translate(value, "/", "."), F.lit("."), F.lit(2)), 2, "0") > "12"


def _day(value: Column) -> Column:
    """Days from the first day to a date in one of the written forms, or null where there is no such date."""
    one, two, year = (F.lpad(F.split_part(F.translate(value, "/", "."), F.lit("."), F.lit(n)), size, "0") for n, size in ((1, 2), (2, 2), (3, 4)))
    iso = F.when(value.contains("-"), value).when(_month_first(value), F.concat_ws("-", year, one, two)).otherwise(F.concat_ws("-", year, two, one))
    return F.datediff(F.to_date(F.try_to_timestamp(iso, F.lit("yyyy-MM-dd"))), F.expr(FIRST_DAY))


def _date_like(value: Column, day: Column) -> Column:
    """A day in the form of another date: its order, its separators, and no leading zeros where that one leaves them out."""
    dotted = F.when(_month_first(value), F.date_format(day, "MM.dd.yyyy")).otherwise(F.date_format(day, "dd.MM.yyyy"))
    short = F.when(value.rlike(r"\b\d[./]"), F.regexp_replace(dotted, r"\b0", "")).otherwise(dotted)
    return F.when(value.contains("-"), F.date_format(day, "yyyy-MM-dd")).when(value.contains("/"), F.translate(short, ".", "/")).otherwise(short)


def _kind(value: Column) -> Column:
    """The validated kind of a match, or null where its rule does not hold."""
    octets = F.transform(F.split(value, r"\."), lambda x: x.cast("int"))
    return (
        F.when(_is("email", value), "email").when(_is("secret", value), "secret").when(_is("access_key", value), "access_key")
        .when(_is("date", value), F.when(_day(value).between(0, DATE_SIDE**2 - 1), "date"))
        .when(_is("address", value), F.when(F.forall(octets, lambda x: x < 256), "address"))
        .when(_is("phone", value), "phone")
        .when(_is("card", value) & _is_card(value), "card")
    )


def _bound(value: Column, function: Callable[[Column], Column]) -> Column:
    """function(value), with the value computed once however often the function reads it."""
    return F.get(F.transform(F.array(value), function), F.lit(0))


def _pieces(value: Column) -> Column:
    """A match cut into values and what stands beside them.

    Short numbers may stand beside a card number, so its run of digits is searched for the parts between separators that
    pass the check: first those written as cards mostly are, then the longest.
    """

    def runs(groups: Column) -> Column:
        def run(first: Column, last: Column) -> Column:
            written = F.regexp_replace(F.array_join(F.slice(groups, first + 1, last - first + 1), ""), "[ -]$", "")
            return F.struct((~written.rlike(USUAL_CARD)).alias("unusual"), (-F.length(written)).alias("size"), first.alias("first"), last.alias("last"), written.alias("value"))

        ends = F.sequence(F.lit(0), F.size(groups) - 1)
        every = F.flatten(F.transform(ends, lambda a: F.transform(F.sequence(a, F.least(a + 18, F.size(groups) - 1)), lambda b: run(a, b))))
        return F.array_sort(F.filter(every, lambda r: _is_card(r["value"])))

    def chosen(found: Column) -> Column:
        def add(taken: Column, r: Column) -> Column:
            return F.when(F.exists(taken, lambda t: (t["first"] <= r["last"]) & (r["first"] <= t["last"])), taken).otherwise(F.array_append(taken, r))

        return F.aggregate(found, F.filter(found, lambda r: F.lit(False)), add)

    def cut(groups: Column, taken: Column) -> Column:
        def piece(group: Column, at: Column) -> Column:
            run = F.get(F.filter(taken, lambda t: at.between(t["first"], t["last"])), F.lit(0))
            return (
                F.when(run.isNull(), F.array(group))
                .otherwise(F.concat(F.when(at == run["first"], F.array(run["value"])).otherwise(F.array().cast("array<string>")),
                                    F.when(at == run["last"], F.array(F.regexp_extract(group, "[ -]?$", 0))).otherwise(F.array().cast("array<string>"))))
            )

        return F.flatten(F.transform(groups, piece))

    groups = F.regexp_extract_all(value, F.lit(r"\d+[ -]?"), F.lit(0))
    return F.when(_is("card", value) & (F.coalesce(_kind(value), F.lit("card")) == "card"), _bound(groups, lambda g: _bound(chosen(runs(g)), lambda t: cut(g, t)))).otherwise(F.array(value))


def _fixed(value: Column, kind: Column) -> Column:
    """The part of a value that changes: (head, stop).  Characters before head and from stop on stay as they are."""
    named = F.length(F.regexp_extract(value, "^" + SECRET_NAME, 0))
    country = F.length(F.regexp_extract(value, r"^\+\d{1,3}[ .(-]+", 0))
    head = F.when(kind == "secret", named).when(kind == "access_key", 4).when(kind == "phone", country).otherwise(0)
    tail = F.when(kind == "email", F.length(value) - F.instr(value, "@") + 1).when(kind == "card", 1).otherwise(0)
    return F.struct(head.alias("head"), (F.length(value) - tail).alias("stop"))


def _parts(item: Column) -> Column:
    """A value as numbers, each with its radix; radix 1 stands for a character that stays."""

    def part(number: Column | int, radix: Column | int) -> Column:
        number, radix = (x if isinstance(x, Column) else F.lit(x) for x in (number, radix))
        return F.struct(number.cast("long").alias("number"), radix.cast("long").alias("radix"))

    def letter(char: Column, at: Column) -> Column:
        free = (at >= item["fixed"]["head"]) & (at < item["fixed"]["stop"])
        return (
            F.when(~free, part(0, 1)).when(char.between("0", "9"), part(F.ascii(char) - 48, 10))
            .when(char.between("a", "z"), part(F.ascii(char) - 97, 26)).when(char.between("A", "Z"), part(F.ascii(char) - 65, 26))
            .otherwise(part(0, 1))
        )

    day = _day(item["value"])
    return (
        F.when(item["kind"] == "date", F.array(part(F.floor(day / DATE_SIDE), DATE_SIDE), part(day % DATE_SIDE, DATE_SIDE)))
        .when(item["kind"] == "address", F.transform(F.split(item["value"], r"\."), lambda x: part(x, 256)))
        .otherwise(F.transform(F.split(item["value"], ""), letter))
    )


def _permuted(parts: Column, kind: Column, key: str) -> Column:
    """A Feistel network over the two halves of a mixed-radix number: each round adds a keyed hash of one to the other."""
    half = F.floor(F.size(parts) / 2).cast("int")
    halves = F.struct(F.slice(parts, F.lit(1), half).alias("left"), F.slice(parts, half + 1, F.size(parts) - half).alias("right"))

    def added(side: Column, other: Column, turn: Column) -> Column:
        seen = F.sha2(F.array_join(F.transform(other, lambda x: x["number"].cast("string")), ","), 256)

        def moved(x: Column, at: Column, seen: Column) -> Column:
            digest = F.sha2(F.concat_ws(":", F.lit(key), kind, turn.cast("string"), at.cast("string"), seen), 256)
            step = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
            return F.struct(((x["number"] + step % x["radix"]) % x["radix"]).alias("number"), x["radix"].alias("radix"))

        return _bound(seen, lambda s: F.transform(side, lambda x, at: moved(x, at, s)))

    def turned(state: Column, turn: Column) -> Column:
        even = turn % 2 == 0
        return F.struct(
            F.when(even, added(state["left"], state["right"], turn)).otherwise(state["left"]).alias("left"),
            F.when(~even, added(state["right"], state["left"], turn)).otherwise(state["right"]).alias("right"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), halves, turned, lambda s: F.transform(F.concat(s["left"], s["right"]), lambda x: x["number"]))


def _written(item: Column) -> Column:
    """The permuted numbers in the form of the value."""
    numbers = item["numbers"]

    def letter(char: Column, at: Column) -> Column:
        free = (at >= item["fixed"]["head"]) & (at < item["fixed"]["stop"])
        code = F.get(numbers, at).cast("int") + 1
        return (
            F.when(~free, char).when(char.between("0", "9"), F.substring(F.lit(DIGITS), code, F.lit(1)))
            .when(char.between("a", "z"), F.substring(F.lit(LOWER), code, F.lit(1)))
            .when(char.between("A", "Z"), F.substring(F.lit(UPPER), code, F.lit(1))).otherwise(char)
        )

    spelled = F.array_join(F.transform(F.split(item["value"], ""), letter), "")
    body = F.left(spelled, F.length(spelled) - 1)
    payload = F.regexp_replace(body, r"\D", "")
    check = F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: d.cast("string")), lambda d: F.call_function("luhn_check", F.concat(payload, d)))
    day = F.date_add(F.expr(FIRST_DAY), (F.get(numbers, F.lit(0)) * DATE_SIDE + F.get(numbers, F.lit(1))).cast("int"))
    return (
        F.when(item["kind"].isNull(), item["value"]).when(item["kind"] == "date", _date_like(item["value"], day))
        .when(item["kind"] == "address", F.array_join(F.transform(numbers, lambda n: n.cast("string")), "."))
        .when(item["kind"] == "card", F.concat(body, F.get(check, F.lit(0)))).otherwise(spelled)
    )


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data in the texts of `docs` by pseudonyms under a secret key.

    Returns one row per row of `docs`: doc_id, text, replaced (how many values).  All other characters of a text stay.
    What stays of a value: the domain of an e-mail address, the country code of a phone number, the name of a
    credential.  Numbers that fail their check (card numbers by check digit, addresses and dates by range)
    are left alone.  Dotted and slashed dates are read with the day first, unless only the month can be.  A null text stays null, with 0 values.  Repeated rows are rows of their own; other columns are not read.
    """
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    values = F.when(F.col("text").rlike("(?i)[0-9@]|passw|secret|token|api[_-]?key"), F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))
    # The texts between the matches are items without a kind.
    found = rows.withColumn("values", values)
    between = F.transform(F.split("text", ANY, -1), lambda b: F.struct(b.alias("value"), F.lit(None).cast("string").alias("kind")))
    pieces = F.transform("values", lambda v: F.transform(_pieces(v), lambda p: F.struct(p.alias("value"), _kind(p).alias("kind"))))
    kinds = F.flatten(F.zip_with(between, pieces, lambda b, p: F.when(p.isNull(), F.array(b)).otherwise(F.concat(F.array(b), p))))
    # One step after another, each reading the one before it once, keeps the expression small.
    bounds = F.transform(kinds, lambda x: F.struct(x["value"], x["kind"], _fixed(x["value"], x["kind"]).alias("fixed")))
    parts = F.transform(bounds, lambda x: F.struct(x["value"], x["kind"], x["fixed"], F.when(x["kind"].isNotNull(), _parts(x)).alias("parts")))
    moved = F.transform(parts, lambda x: F.struct(x["value"], x["kind"], x["fixed"], F.when(x["kind"].isNotNull(), _permuted(x["parts"], x["kind"], key)).alias("numbers")))
    written = F.transform(moved, lambda x: F.struct(_written(x).alias("written"), x["kind"].isNotNull().alias("done")))
    found = found.withColumn("items", F.when(F.size("values") > 0, written))
    text = F.array_join(F.transform("items", lambda x: x["written"]), "")
    return found.select(
        "doc_id", F.when(F.size("values") > 0, text).otherwise(F.col("text")).alias("text"),
        F.when(F.size("values") > 0, F.size(F.filter("items", lambda x: x["done"]))).otherwise(0).alias("replaced"))


def run_pseudonymize(spark: SparkSession, root: str) -> DataFrame:
    """The corpus with pseudonyms; the session setting kestrel.pseudonym.key holds the key (a public one if unset)."""
    return pseudonymize(read_table(spark, root, "documents"), spark.conf.get("kestrel.pseudonym.key", "public"))
