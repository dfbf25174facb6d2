"""Replace personal data by keyed surrogates of the same kind, with built-in functions only."""

from __future__ import annotations

import hmac
from collections.abc import Iterable
from itertools import chain, groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnguard.llm.stored import stored

#: Given names by (gender, script). A name is replaced by another of its own list.
GIVEN_NAMES = {
    "female latin": tuple(
        "Alice Amanda Amy Andrea Angela Anna Anne Barbara Brigitte Camille Carmen Caroline Catherine Charlotte Christine Claire "
        "Claudia Deborah Elena Elizabeth Emily Emma Eva Hannah Heike Helen Helga Ingrid Isabel Jane Jennifer Jessica Julia Karen "
        "Katharina Laura Linda Lisa Lucia Margaret Maria Marie Martha Mary Michelle Monika Nancy Nicole Olivia Patricia Petra "
        "Rachel Sabine Sandra Sara Sarah Sophie Susan Teresa Ursula".split()
    ),
    "male latin": tuple(
        "Adam Alexander Andreas Andrew Anthony Antonio Benjamin Brian Carlos Charles Christopher Daniel David Edward Eric Fernando "
        "Francisco Franz George Hans Heinrich Henry Jack Jacques James Jean Johannes John Jorge Joseph Juan Kevin Klaus Louis Luis "
        "Manuel Martin Matthew Matthias Michael Miguel Nicolas Olivier Pablo Patrick Paul Pedro Peter Philippe Pierre Richard "
        "Robert Stefan Stephen Steven Thomas Walter William Wolfgang".split()
    ),
    "female cyrillic": tuple(
        "Александра Анастасия Анна Валентина Вера Галина Дарья Екатерина Елена Ирина Людмила Марина Мария Наталья Нина Ольга "
        "Светлана Софья Татьяна Юлия".split()
    ),
    "male cyrillic": tuple(
        "Александр Алексей Андрей Антон Борис Виктор Владимир Георгий Дмитрий Евгений Иван Игорь Константин Максим Михаил "
        "Николай Олег Павел Сергей Юрий".split()
    ),
}
#: Forms of address after which a capitalised word is a family name.
TITLES = ("Mr", "Mrs", "Ms", "Miss", "Dr", "Prof", "Herr", "Frau", "Monsieur", "Madame", "Señor", "Señora", "Господин", "Госпожа")
#: Syllables of made-up family names, by script.
SYLLABLES = {
    "latin": ("bar", "ber", "dal", "den", "fel", "gar", "hol", "kem", "lan", "mar", "nor", "pel", "ros", "sel", "tor", "wen"),
    "cyrillic": ("бар", "вер", "гор", "дал", "ждан", "зим", "кор", "лаз", "мир", "нов", "пан", "рож", "сав", "тар", "фед", "чер"),
}


def _any_of(words: Iterable[str]) -> str:
    """Pattern of a list of words, parted by first letter so that a miss costs few comparisons."""
    by_letter = groupby(sorted(words, reverse=True), key=lambda w: w[0])
    return "|".join(f"{letter}(?:{'|'.join(w[1:] for w in same)})" for letter, same in by_letter)


_BEFORE_FAMILY = rf"(?:(?:{_any_of(chain(*GIVEN_NAMES.values()))})(?!\p{{L}})|(?:{_any_of(TITLES)})(?!\p{{L}})\.?)"
#: Forms of address and given names, initials, and the family name after them.
FULL_NAME = (
    rf"(?=\p{{Lu}}\p{{Ll}})(?<!\p{{L}})({_BEFORE_FAMILY}(?:[ -]{_BEFORE_FAMILY})*)(?: \p{{Lu}}\.)* "
    r"(\p{Lu}(?:['’]\p{Lu})?[\p{L}\p{M}]++(?:-\p{Lu}[\p{L}\p{M}]++)*)"
)
#: What stands before a secret. After a colon, only a long value or one with a digit is a secret.
SECRET_NAME = (
    r"(?<!\p{L})(?i:token|secret|password|passwd|passphrase|(?:api|access|secret|private)[_ -]?key)"
    r"""(?: ?= ?["']?|["']? ?: ?["']?(?=[^\s"'<>,;]*\d|[^\s"'<>,;]{16}))(?=[^\s"'<>,;]{6})"""
)
_ACCOUNT = r"[A-Z]{2}\d{2} ?[A-Z0-9]{4}(?: ?(?=[A-Z]{0,3}\d)[A-Z0-9]{4}){1,6}(?: ?(?=[A-Z]{0,2}\d)[A-Z0-9]{1,3})?"
#: E-mail; named secret; network address, phone, national number or payment card; bank account; bare secret.
ENTITY = "|".join((
    r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    rf"(?=[tTsSpPaA]){SECRET_NAME}[^\s\"'<>,;]++",
    r"(?=[0-9+(])(?:" + "|".join((
        r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
        r"(?<!\d)(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{4}(?!\d)",
        r"\+\d{1,3}(?:[ .-]?\d{2,4}){3,4}(?!\d)",
        r"(?<![\d-])\d{3}-\d{2,3}-\d{4}(?![\d-])",
        r"(?<![\d\p{L}])\d(?:[ -]?\d){12,18}(?![\d\p{L}])",
    )) + ")",
    rf"(?<![\p{{L}}\p{{N}}]){_ACCOUNT}(?![\p{{L}}\p{{N}}])",
    r"(?<![\p{L}\p{N}])[0-9a-fA-F]{32,}+(?![\p{L}\p{N}])",
))


def holds_entity(text: Column) -> Column:
    """Whether a text has an entity; the full pattern is tried only where a sign or digit calls for it."""
    signed = text.rlike("[@0-9=:]|[a-fA-F]{32}") & text.rlike(ENTITY)
    return F.coalesce(signed | text.rlike(FULL_NAME), F.lit(False))


def entity_pattern(text: Column) -> Column:
    """Pattern of all entities of a text: the general forms, and each part of the full names in it wherever it stands."""
    before = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(FULL_NAME), F.lit(1)), lambda names: F.split(names, "[ -]")))
    given = F.filter(before, lambda name: ~name.rlike(rf"^(?:{_any_of(TITLES)})?\.?$"))
    names = F.sort_array(F.array_distinct(F.concat(given, F.regexp_extract_all(text, F.lit(FULL_NAME), F.lit(2)))), asc=False)
    listed = F.concat(F.lit(rf"{ENTITY}|(?=\p{{Lu}})(?<!\p{{L}})(?:"), F.array_join(names, "|"), F.lit(r")(?!\p{L})"))
    return F.when(F.size(names) > 0, listed).otherwise(ENTITY)


def _label(entity: Column) -> Column:
    """The name before a named secret, which stays; empty for other entities."""
    return F.regexp_extract(entity, f"^{SECRET_NAME}", 0)


def kind_of(entity: Column, named: Column) -> Column:
    """Kind of an entity without its label; ``named`` says whether it had one."""
    kind = F.when(entity.rlike(r"^[0-9a-fA-F]{32,}$"), "secret").when(named, "password")
    kind = kind.when(entity.contains("@"), "email").when(entity.rlike(r"^(\d+\.){3}\d+$"), "address")
    kind = kind.when(entity.rlike(r"^[+(]"), "phone").when(entity.rlike(r"^\d"), "number").when(entity.rlike(r"^[A-Z]{2}\d"), "account")
    for group, names in GIVEN_NAMES.items():
        kind = kind.when(entity.isin(*names), f"given {group}")
    return kind.when(entity.rlike(r"\p{IsCyrillic}"), "family cyrillic").otherwise("family latin")


def _plain(entity: Column, kind: Column) -> Column:
    """One form for all spellings of an entity: without separators, or in lower case."""
    plain = F.when(kind.isin("phone", "number", "account"), F.regexp_replace(entity, r"[^\p{L}\p{N}]", ""))
    return plain.when(kind.startswith("given") | (kind == "password"), entity).otherwise(F.lower(entity))


def _next_names(names: tuple[str, ...], key: str) -> Column:
    """Map from each name to the next one in a secret order: no name stays, and one pair tells nothing of the others."""
    order = sorted(names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256"))
    return F.create_map(*map(F.lit, chain(*zip(order, order[1:] + order[:1]))))


def _draw(key: str) -> Column:
    """Surrogate of ``plain`` for the given ``attempt``, from a keyed hash."""
    stream = F.sha2(F.concat_ws("|", F.lit(key), "kind", "plain", F.col("attempt").cast("string")), 512)

    def nibble(i):
        return F.conv(F.substring(stream, i % 128 + 1, F.lit(1)), 16, 10).cast("int")

    def letter_or_digit(c, i):
        small = F.lower(c) == c
        letter = F.char(F.when(small, 97).otherwise(65) + (nibble(i) * 16 + nibble(i + 7)) % 26)
        return F.when(c.rlike(r"\d"), (nibble(i) % 10).cast("string")).when(c.rlike(r"\p{L}"), letter).otherwise(c)

    def spelled(text: Column) -> Column:
        return F.array_join(F.transform(F.split(text, ""), letter_or_digit), "")

    octets = F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (nibble(i * 2) * 15 + nibble(i * 2 + 1) + 1).cast("string"))
    out = F.when(F.col("kind") == "email", F.concat(spelled(F.substring_index("plain", "@", 1)), F.lit("@mail"), nibble(F.lit(99)).cast("string"), F.lit(".example.org")))
    out = out.when(F.col("kind") == "address", F.array_join(octets, "."))
    out = out.when(F.col("kind") == "secret", F.rpad(stream, F.length("plain"), stream))
    out = out.when(F.col("kind") == "password", spelled(F.col("plain")))
    out = out.when(F.col("kind") == "account", F.concat(F.substring("plain", 1, 2), spelled(F.expr("substring(plain, 3)"))))
    out = out.when(F.col("kind").isin("phone", "number"), F.concat(F.substring("plain", 1, 1), spelled(F.expr("substring(plain, 2)"))))
    for group, names in GIVEN_NAMES.items():
        out = out.when(F.col("kind") == f"given {group}", F.element_at(_next_names(names, key), F.col("plain")))
    for script, parts in SYLLABLES.items():
        # Further attempts add a syllable, so there is always room for one more name.
        pieces = F.transform(F.sequence(F.lit(1), F.lit(3) + F.col("attempt")), lambda i: F.element_at(F.array(*map(F.lit, parts)), nibble(i) + 1))
        out = out.when(F.col("kind") == f"family {script}", F.array_join(pieces, ""))
    return out


def _render(entity: Column, kind: Column, new: Column) -> Column:
    """Write a surrogate the way the entity was written: separators, capitals."""
    def sign(c, i):
        place = F.length(F.regexp_replace(F.substring(entity, F.lit(1), i + 1), r"[^\p{L}\p{N}]", ""))
        return F.when(c.rlike(r"[\p{L}\p{N}]"), F.substring(new, place, F.lit(1))).otherwise(c)

    written = F.array_join(F.transform(F.split(entity, ""), sign), "")
    return (
        F.when(kind.isin("phone", "number", "account"), written)
        .when(kind == "password", new)
        .when(kind.startswith("family"), F.initcap(new))
        .when((entity == F.upper(entity)) & (entity != F.lower(entity)), F.upper(new))
        .otherwise(new)
    )


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """``kind``, ``plain`` and ``new`` for distinct (kind, plain).

    A surrogate may neither be shared by two entities nor be an entity of the input.
    Where that happens, all but one draw again until nothing clashes.
    """
    real = entities.select("kind", F.col("plain").alias("new"), F.lit(True).alias("real"))
    open_, done = entities.withColumn("attempt", F.lit(0)), None
    while True:
        drawn = open_.withColumn("new", _draw(key))
        taken = real.where(~F.col("kind").startswith("given"))
        if done is not None:
            taken = taken.union(done.select("kind", "new", F.lit(True)))
        winner = drawn.groupBy("kind", "new").agg(F.min("plain").alias("winner"))
        checked = drawn.join(winner, ["kind", "new"]).join(taken.distinct(), ["kind", "new"], "left")
        checked = stored(
            checked.withColumn("fine", F.col("real").isNull() & (F.col("plain") == F.col("winner"))), "surrogates"
        )
        fine = checked.where("fine").select("kind", "plain", "new")
        done = fine if done is None else done.union(fine)
        open_ = checked.where("not fine").select("kind", "plain", (F.col("attempt") + 1).alias("attempt"))
        if open_.isEmpty():
            return done


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace e-mail and network addresses, phone, card and account numbers, secrets and names.

    Returns one row per input row: the id, ``text`` with surrogates, ``n_entities``
    (mentions replaced). The same entity gets the same surrogate in all documents,
    however it is spaced or capitalised; different entities get different ones. Names
    keep gender and script, numbers their digits' grouping. Whoever lacks the ``key`` cannot
    redo the mapping: keep it secret, and draw it at random.

    A name is found where a capitalised word follows a listed given name or a form of
    address. Its parts are then replaced wherever they stand in that text. Names that
    never come with either stay. Check digits of cards and accounts are not kept valid.

    A null text stays null. Repeated rows get equal results.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    rows = docs.select(
        F.col(id_col), F.xxhash64(F.col(id_col), F.col(text_col)).alias("row"), F.col(text_col).cast("string").alias("text")
    )
    holding = rows.where(holds_entity(F.col("text"))).withColumn("pattern", entity_pattern(F.col("text")))
    found = F.regexp_extract_all("text", F.col("pattern"), F.lit(0))
    holding = holding.select(id_col, "row", F.split("text", F.col("pattern"), -1).alias("pieces"), found.alias("found")).checkpoint()
    mentions = holding.select("row", F.explode("found").alias("entity")).distinct().withColumn("label", _label(F.col("entity")))
    mentions = mentions.withColumn("bare", F.substring("entity", F.length("label") + 1, F.length("entity")))
    mentions = mentions.withColumn("kind", kind_of(F.col("bare"), F.col("label") != ""))
    mentions = mentions.withColumn("plain", _plain(F.col("bare"), F.col("kind")))
    table = surrogate_table(mentions.select("kind", "plain").distinct(), key)
    new = F.concat("label", _render(F.col("bare"), F.col("kind"), F.col("new")))
    pairs = mentions.join(table, ["kind", "plain"]).select("row", F.struct("entity", new.alias("new")).alias("pair"))
    swaps = pairs.groupBy("row").agg(F.map_from_entries(F.collect_list("pair")).alias("swaps"))
    mended = F.zip_with("pieces", "found", lambda p, e: F.concat(p, F.coalesce(F.element_at("swaps", e), F.lit(""))))
    replaced = holding.join(swaps, "row").select(
        id_col, F.array_join(mended, "").alias("text"), F.size("found").alias("n_entities")
    )
    others = rows.where(~holds_entity(F.col("text")))
    return others.select(id_col, "text", F.lit(0).alias("n_entities")).union(replaced)
