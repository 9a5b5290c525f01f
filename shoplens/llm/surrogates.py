"""Replacement of personal data and secrets by keyed surrogates.

Every detected entity gets a made-up one of the same type and shape, drawn from
a secret key: digits stay digits, letters keep their case and script, and a
titled name keeps its gender. An entity has the same surrogate wherever it
occurs and however it is written, names are also replaced where they stand
without a title in the same text, and a check over all of them keeps two entities from sharing one.

Everything is column expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.sources.tables import ensure_checkpoint_dir

#: Titles by the gender they tell, for names in the four languages and in Cyrillic.
TITLES = {
    "female": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа"],
    "male": ["Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин"],
}
#: Given names and family names that stand in for titled names, by script and gender.
NAMES = {
    "latin": {
        "female": ["Anna", "Clara", "Elena", "Julia", "Laura", "Maria", "Nora", "Sofia"],
        "male": ["Adam", "Daniel", "Felix", "Hugo", "Leo", "Martin", "Oscar", "Simon"],
        "family": ["Adler", "Berger", "Costa", "Duval", "Keller", "Lorenz", "Marin", "Navarro", "Porter", "Walker"],
    },
    "cyrillic": {
        "female": ["Анна", "Вера", "Елена", "Мария", "Ольга"],
        "male": ["Антон", "Борис", "Иван", "Олег", "Павел"],
        "family": ["Бондаренко", "Коваленко", "Мельниченко", "Петренко", "Шевченко"],
    },
}
_TITLE = "|".join(x for names in TITLES.values() for x in names)
_WORD = r"\p{Lu}(?:\p{L}|['-](?!s\b)(?=\p{L}))+"
#: Kinds that can be written with different separators.
GROUPED = ["iban", "phone", "national_phone", "ssn", "card"]
#: Country codes, by the length that their first digits tell.
_COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: What counts as an entity, by type. Where several would start at one place, the first listed wins.
PATTERNS = {
    "email": r"[\w.%+-]+@[\w-]+(?:\.[\w-]+)*\.[A-Za-z]{2,}",
    "aws_key": r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b",
    "password": r"(?i:\b(?:password|passwd|pwd|secret|token|api_?key)\b)\s*[=:]\s*[\"']?[^\s\"',;]{6,}",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "phone": r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}\b",
    "ssn": r"\b\d{3}-\d{2}-\d{4}\b",
    "card": r"\b(?:\d{4}[ -]?){3}\d{1,7}\b",
    "ip": r"\b(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)\b",
    # area code in brackets, groups of three, three and four, pairs, or a leading 0 and one or two groups
    "national_phone": r"(?<![\w.,/+-])(?:\((?:\d{3}\) ?\d{3}[ .-]\d{4}|0\d{1,4}\) ?\d{3,8}(?:[ -]\d{2,5})?)|\d{3}(?<a>[.-])\d{3}\k<a>\d{4}"
    r"|0[1-9](?<b>[ .-]?)\d{2}(?:\k<b>\d{2}){3}|0\d{2,4}[ /-]\d{5,8}|0\d{2,4}[ /-]\d{3,4}[ -]\d{3,4})(?![ /.-]?\d)\b",
    "name": rf"\b(?:{_TITLE})\.? {_WORD}(?: {_WORD})?",
}
ENTITY = "(?U)" + "|".join(f"(?:{x})" for x in PATTERNS.values())


def entity_type(entity: Column) -> Column:
    """The first pattern that the whole entity fits."""
    kinds = [F.when(entity.rlike(f"(?U)^(?:{x})$"), F.lit(k)) for k, x in PATTERNS.items()]
    return F.coalesce(*kinds)


def _digest(key: str, entity: Column, attempt: Column) -> Column:
    """Fifty-odd pseudo-random hexadecimal digits that nobody can tell without the key."""
    inner = F.sha2(F.concat(F.lit(key + "\x00inner\x00"), attempt.cast("string"), F.lit("\x00"), entity), 256)
    return F.sha2(F.concat(F.lit(key + "\x00outer\x00"), inner), 256)


def _number(digest: Column, place: Column | int, below: Column | int) -> Column:
    part = F.substring(digest, F.lit(1) + F.lit(place) * 4 % 60, F.lit(4))
    return F.conv(part, 16, 10).cast("int") % below


def _letters(digest: Column, entity: Column, first: Column) -> Column:
    """The entity with each digit and letter replaced by another of its kind, from a place on."""
    def other(x: Column, i: Column) -> Column:
        drawn = _number(F.sha2(F.concat(digest, (i / 15).cast("int").cast("string")), 256), i % 15, 65536)
        pick = lambda alphabet: F.substring(F.lit(alphabet), drawn % len(alphabet) + 1, F.lit(1))
        return (
            F.when(i < first, x)
            .when(x.rlike("[0-9]"), pick("0123456789"))
            .when(x.rlike("[a-f]"), pick("abcdef"))
            .when(x.rlike("[g-z]"), pick("ghijklmnopqrstuvwxyz"))
            .when(x.rlike("[A-Z]"), pick("ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
            .otherwise(x)
        )

    return F.array_join(F.transform(F.split(entity, ""), other), "")


def _name(digest: Column, kind: Column, name: Column, attempt: Column) -> Column:
    """Another given name of the gender, or family name, in the same script."""
    def pick(names: list[str]) -> Column:
        return F.element_at(F.array(*[F.lit(x) for x in names]), _number(digest, 0, len(names)) + 1)

    def of(script: str) -> Column:
        known = NAMES[script]
        # more letters make more names, and every new attempt adds some
        more = F.translate(F.substring(digest, F.lit(20), F.lit(4) + 2 * attempt), "0123456789abcdef", "aeiouaeiounrlsmt" if script == "latin" else "аеиоуаеиоунрлсмт")
        first = F.when(kind == "female", pick(known["female"])).when(kind == "male", pick(known["male"])).otherwise(pick(known["family"]))
        return F.concat(first, more)

    return F.when(name.rlike(r"\p{IsCyrillic}"), of("cyrillic")).otherwise(of("latin"))


def _units(kind: Column, entity: Column) -> Column:
    """What has a surrogate of its own, however it is written: each name, a number's digits, or a lower-case address."""
    return (
        F.when(kind == "name", F.slice(F.split(entity, " "), 2, 2))
        .when(kind.isin(GROUPED), F.array(F.regexp_replace(entity, "[^+0-9A-Za-z]", "")))
        .when(kind == "email", F.array(F.lower(entity)))
        .otherwise(F.array(entity))
    )


def _written_as(entity: Column, drawn: Column) -> Column:
    """The drawn digits and letters with the entity's separators."""
    def other(x: Column, i: Column) -> Column:
        place = F.length(F.regexp_replace(F.substring(entity, F.lit(1), i + 1), "[^+0-9A-Za-z]", ""))
        return F.when(x.rlike("[+0-9A-Za-z]"), F.substring(drawn, place, F.lit(1))).otherwise(x)

    return F.array_join(F.transform(F.split(entity, ""), other), "")


def surrogate(key: str, kind: Column, entity: Column, attempt: Column) -> Column:
    """A made-up entity of the same type and shape; another one for each attempt.

    Attempts after the first choose among more names, hosts and addresses, so
    that any number of entities find one each.
    """
    digest = _digest(key, entity, attempt)
    kept = (  # characters that tell the type and stay
        F.when(kind == "aws_key", 4)
        .when(kind == "password", F.length(F.regexp_extract(entity, r"^\w+\s*[=:]\s*[\"']?", 0)))
        .when(kind == "iban", 2)
        .when(kind == "phone", F.length(F.regexp_extract(entity, _COUNTRY, 0)))
        .when(kind == "national_phone", F.length(F.regexp_extract(entity, "^0?", 0)))
        .otherwise(0)
    )
    # a private network, then the addresses that are reserved for no one
    network = F.when(attempt == 0, "10").otherwise((240 + _number(digest, 3, 16)).cast("string"))
    address = F.concat_ws(".", network, *[_number(digest, k, 256).cast("string") for k in range(3)])
    host = F.regexp_extract(entity, "@.*", 0)
    part = F.when(attempt == 0, "").otherwise(F.concat(F.lit("h"), F.substring(digest, 40, 10), F.lit(".")))
    mail = F.concat(_letters(digest, F.regexp_extract(entity, "^[^@]*", 0), F.lit(0)), F.when(host != "", F.concat(F.lit("@"), part, F.lit("example.org"))).otherwise(""))
    return (
        F.when(kind.isin("female", "male", "family"), _name(digest, kind, entity, attempt)).when(kind == "ip", address).when(kind == "email", mail)
        .otherwise(_letters(digest, entity, kept))
    )


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """A surrogate for each distinct entity: entity, kind, surrogate.

    Entities are taken apart into units (see ``_units``). No two units share a
    surrogate and none gets a real unit of the corpus: those that would draw
    again until all differ. A name without a title is a unit by itself.
    """
    kind, entity, unit = F.col("kind"), F.col("entity"), F.col("unit")
    distinct = entities.select("entity").distinct().withColumn("kind", entity_type(entity))
    parts = distinct.select("entity", "kind", F.size(_units(kind, entity)).alias("n"), F.posexplode(_units(kind, entity)).alias("place", "unit")).checkpoint()
    gender = F.when(entity.rlike("^(?:" + "|".join(TITLES["female"]) + r")\b"), "female").otherwise("male")
    role = F.when(kind == "name", F.when((F.col("n") > 1) & (F.col("place") == 0), gender).otherwise("family")).otherwise(kind)
    known = parts.groupBy("unit").agg(F.coalesce(F.max(role), F.lit("family")).alias("kind")).withColumn("attempt", F.lit(0)).checkpoint()
    while True:
        drawn = known.withColumn("surrogate", surrogate(key, kind, unit, F.col("attempt"))).checkpoint()
        winners = drawn.groupBy("surrogate").agg(F.min("unit").alias("winner"))
        taken = known.select(unit.alias("surrogate"), F.lit(True).alias("taken"))
        checked = drawn.join(winners, "surrogate").join(taken, "surrogate", "left")
        again = (unit != F.col("winner")) | F.col("taken").isNotNull()
        checked = checked.select("unit", "kind", "surrogate", "attempt", again.alias("again")).checkpoint()
        if checked.where("again").isEmpty():
            break
        known = checked.select("unit", "kind", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"))
    whole = parts.join(checked.select("unit", "surrogate"), "unit").groupBy("entity", "kind").agg(
        F.sort_array(F.collect_list(F.struct("place", "surrogate"))).alias("parts")
    )
    joined = F.array_join(F.col("parts.surrogate"), " ")
    return whole.select(
        "entity", "kind",
        F.when(kind == "name", F.concat_ws(" ", F.regexp_extract(entity, rf"^(?:{_TITLE})\.?", 0), joined))
        .when(kind.isin(GROUPED), _written_as(entity, joined)).otherwise(joined).alias("surrogate"),
    )


def replace_entities(documents: DataFrame, key: str, text: str = "text") -> DataFrame:
    """The documents with every entity in ``text`` replaced by its surrogate.

    All rows and columns are kept, and a column ``n_replaced`` is added or
    replaced. A NULL text stays NULL with 0 replacements. The same key gives
    the same surrogates for the same corpus; keep it secret, as it links
    surrogates with guessed entities.

    Only rows with entities are shuffled: their entities one by one to find
    the surrogates, which then come back to the row.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    columns = [x for x in documents.columns if x != "n_replaced"]
    rows = documents.select(F.struct(*[F.col(f"`{x}`") for x in columns]).alias("row"))
    body = F.col("row").getField(text)
    found = F.regexp_extract_all(body, F.lit(ENTITY), F.lit(0))
    hit = F.coalesce(body.rlike(r"[@+0-9=:]|" + f"(?:{_TITLE})"), F.lit(False))  # cheap, and true wherever ENTITY fits
    rows = rows.withColumn("found", F.when(hit, found))
    titled = F.filter("found", lambda x: x.rlike(rf"^(?:{_TITLE})\.? "))
    names = F.array_distinct(F.flatten(F.transform(titled, lambda x: F.slice(F.split(x, " "), 2, 2))))
    rows = rows.withColumn("names", F.sort_array(names, asc=False))
    pattern = F.when(F.size("names") > 0, F.concat(F.lit(ENTITY + r"|\b(?:"), F.array_join("names", "|"), F.lit(r")\b"))).otherwise(ENTITY)
    found = F.when(F.size("names") > 0, F.regexp_extract_all(body, pattern, F.lit(0))).otherwise(F.col("found"))
    rows = rows.withColumn("entities", F.when(hit, found).otherwise(F.array().cast("array<string>")))
    some = rows.where(F.size("entities") > 0).withColumn("id", F.monotonically_increasing_id()).checkpoint()
    none = rows.where(F.coalesce(F.size("entities"), F.lit(0)) <= 0)
    places = some.select("id", F.posexplode("entities").alias("place", "entity"))
    known = surrogates(places, key)
    swaps = (
        places.join(known.select("entity", "surrogate"), "entity")
        .groupBy("id").agg(F.sort_array(F.collect_list(F.struct("place", "surrogate"))).alias("swaps"))
    )
    between = F.split(body, pattern, -1)
    swapped = F.concat(
        F.array_join(F.zip_with(F.slice(between, 1, F.size("swaps")), "swaps", lambda a, b: F.concat(a, b["surrogate"])), ""),
        F.element_at(between, -1),
    )
    done = some.join(swaps, "id").select("row", swapped.alias("new"), F.size("swaps").alias("n_replaced"))
    both = done.unionByName(none.select("row", body.alias("new"), F.lit(0).alias("n_replaced")))
    return both.select(
        *[(F.col("new") if x == text else F.col("row").getField(x)).alias(x) for x in columns], "n_replaced"
    )
