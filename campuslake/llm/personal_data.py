"""Personal data in texts replaced by keyed surrogates of the same type and format.

The same entity gets the same surrogate in every document and in every way it
is written, and different entities get different ones: surrogates are checked
against each other and against the entities of the corpus, and those that
clash are drawn again.  All of it is Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslake.sources.sinks import checkpoint_root

MALE_TITLES = r"Mr|Herr|Señor|Monsieur|г-н"
FEMALE_TITLES = r"Mrs|Ms|Miss|Frau|Señora|Madame|г-жа"
NAME = r"\b(?:" + MALE_TITLES + "|" + FEMALE_TITLES + r")\.? \p{Lu}[\p{Ll}'-]+(?: \p{Lu}[\p{Ll}'-]+)?"
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++"
IP = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)"
#: Phone numbers, then runs of 13 to 19 digits (payment cards), social security numbers, bank accounts.
PHONE = r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)|(?<!\d)(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?!\d)"
NUMBER = r"(?<![\d.])\d(?:[ -]?\d){12,18}(?![\d])|(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])|\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?\b"
#: Access keys and tokens: long runs of letters with digits among them.
SECRET = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]{0,60}\d)(?=[0-9_-]{0,60}[A-Za-z])[A-Za-z0-9_-]{20,}"
ENTITY = "|".join([EMAIL, IP, PHONE, NUMBER, SECRET, NAME])
#: A text without any of these has no entity.
HINT = r"[0-9@]|" + MALE_TITLES + "|" + FEMALE_TITLES

#: Given names of surrogates by gender and script, and the syllables of their surnames; one for each hexadecimal digit.
MALE = "Adam Alan Carl Dean Eric Evan Frank Hugo Ivan Jack Karl Leon Mark Noah Otto Paul".split()
FEMALE = "Alice Anna Beth Clara Diana Ella Emma Grace Helen Irene Julia Laura Maria Nora Rosa Vera".split()
MALE_CYRILLIC = "Антон Борис Вадим Глеб Денис Егор Иван Илья Кирилл Лев Марк Никита Олег Павел Роман Юрий".split()
FEMALE_CYRILLIC = "Алла Анна Вера Галина Дарья Елена Жанна Зоя Инна Лидия Майя Нина Ольга Раиса Софья Юлия".split()
SYLLABLES = "bar dor fen gar hal ker lan mor nel par ros sel tam ver win zan".split()
SYLLABLES_CYRILLIC = "бар вер гал дор зан кер лан мор нел пар рос сел там фен хор цан".split()


def _pick(values: list[str], digit: Column) -> Column:
    """The value that a hexadecimal digit stands for."""
    return F.get(F.array(*map(F.lit, values)), F.conv(digit, 16, 10).cast("int"))


def canonical(entity: Column) -> Column:
    """What two ways to write an entity have in common: letters in lower case, digits, and ``@`` and dots of addresses.

    Of a name it is the surname, so that all who share one also share its surrogate.
    """
    addressed = entity.contains("@") | entity.rlike(f"^(?:{IP})$")
    surname = F.concat(F.lit("name "), F.regexp_extract(entity, r"\S+$", 0))
    return F.lower(F.when(addressed, entity).when(entity.rlike(f"^(?:{NAME})$"), surname).otherwise(F.regexp_replace(entity, r"[^\p{L}\p{N}]", "")))


def _stream(key: str, *parts: Column) -> Column:
    """128 keyed hexadecimal digits."""
    text = F.concat_ws("\x1f", F.lit(key), *parts)
    return F.concat(F.sha2(text, 256), F.sha2(F.concat(text, F.lit("\x1f")), 256))


def _same_format(text: Column, stream: Column) -> Column:
    """Other letters and digits in place of those of ``text``, alike in case and script; the rest stays."""
    hexadecimal = text.rlike("^[0-9a-fA-F]{16,}$")

    def change(state: Column, c: Column) -> Column:
        digit = F.substr(stream, F.pmod(state["n"], F.lit(128)) + 1, F.lit(1))
        letter = (
            F.when(hexadecimal, F.translate(digit, "0123456789", "abcdefabcd"))
            .when(c.rlike(r"\p{IsCyrillic}"), F.translate(digit, "0123456789abcdef", "абвгдезиклмнопрс"))
            .otherwise(F.translate(digit, "0123456789abcdef", "kmnprstuvwbcdfgh"))
        )
        new = (F.when(c.rlike(r"\p{N}"), F.translate(digit, "abcdef", "135790"))
               .when(c.rlike(r"\p{Lu}"), F.upper(letter)).when(c.rlike(r"\p{L}"), letter).otherwise(c))
        return F.struct(F.concat(state["out"], new).alias("out"), (state["n"] + (new != c).cast("int") + F.when((new == c) & c.rlike(r"[\p{L}\p{N}]"), 1).otherwise(0)).alias("n"))

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("n"))
    return F.aggregate(F.split(text, ""), start, change, lambda state: state["out"])


def surrogate(entity: Column, attempt: Column, key: str, given_attempt: Column) -> Column:
    """What replaces an entity at the given attempt; that for the given name of a person is counted separately."""
    stream = _stream(key, canonical(entity), attempt.cast("string"))
    digit = lambda i: F.substring(stream, i, 1)
    octets = F.concat_ws(".", *(F.conv(F.substring(stream, 2 * i + 1, 2), 16, 10) for i in range(4)))
    domain = F.lower(F.regexp_extract(entity, "@(.*)$", 1))
    more = F.when(attempt > 0, F.substr(stream, F.lit(60), attempt)).otherwise("")
    mail = F.concat(
        _same_format(F.regexp_extract(entity, "^[^@]*", 0), stream), more, F.lit("@"),
        _same_format(F.regexp_extract(domain, r"^[^.]*", 0), _stream(key, domain)), F.lit(".example."),
        F.regexp_extract(domain, r"[^.]*$", 0),
    )
    title = F.regexp_extract(entity, r"^\S+ ", 0)
    cyrillic, female = entity.rlike(r"\p{IsCyrillic}$"), title.rlike(f"^(?:{FEMALE_TITLES})\\b")
    drawn = _stream(key, F.lower(F.regexp_extract(entity, r"^\S+ (\S+) ", 1)), given_attempt.cast("string"))
    first = F.substring(drawn, 1, 1)
    given = (F.when(cyrillic & female, _pick(FEMALE_CYRILLIC, first)).when(cyrillic, _pick(MALE_CYRILLIC, first))
             .when(female, _pick(FEMALE, first)).otherwise(_pick(MALE, first)))
    longer = F.when(given_attempt > 0, F.transform(F.sequence(F.lit(2), given_attempt + 1), lambda i: F.substr(drawn, i, F.lit(1))))
    given = F.concat(given, F.coalesce(F.array_join(F.transform(
        longer, lambda d: F.when(cyrillic, _pick(SYLLABLES_CYRILLIC, d)).otherwise(_pick(SYLLABLES, d))), ""), F.lit("")))
    syllables = F.transform(F.sequence(F.lit(2), attempt + 4), lambda i: F.substr(stream, i, F.lit(1)))
    surname = F.initcap(F.array_join(F.transform(
        syllables, lambda d: F.when(cyrillic, _pick(SYLLABLES_CYRILLIC, d)).otherwise(_pick(SYLLABLES, d))), ""))
    name = F.concat(title, F.when(entity.rlike(r"^\S+ \S+ \S+$"), F.concat(given, F.lit(" "))).otherwise(""), surname)
    country = F.regexp_extract(entity, r"^\+\d{1,3}(?=\D)", 0)
    other = F.concat(country, _same_format(F.substr(entity, F.length(country) + 1), stream))
    return F.when(entity.contains("@"), mail).when(entity.rlike(f"^(?:{IP})$"), octets).when(entity.rlike(f"^(?:{NAME})$"), name).otherwise(other)


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``entity`` and ``surrogate`` for distinct ``entity`` values.

    Where surrogates of different entities are the same, or one is itself an
    entity, all but the first entity's are drawn again until none clashes.  For
    names this holds of surnames; then given names are drawn again where two
    people with one surname would become the same.
    """
    checkpoint_root(entities.sparkSession)
    whole = F.lower(F.regexp_replace("entity", r"[^\p{L}\p{N}@]", ""))
    own = entities.select("entity", canonical(F.col("entity")).alias("canonical"), F.lit(0).alias("attempt"), whole.alias("whole"), F.lit(0).alias("given")).checkpoint()
    taken = own.select(F.col("canonical").alias("drawn"), F.lit("").alias("canonical")).distinct()
    while True:
        drawn = own.withColumn("surrogate", surrogate(F.col("entity"), F.col("attempt"), key, F.col("given"))).checkpoint()
        claims = drawn.select(canonical(F.col("surrogate")).alias("drawn"), "canonical")
        clash = (claims.union(taken).groupBy("drawn").agg(F.min("canonical").alias("first"), F.max("canonical").alias("last"))
                 .where(F.col("first") != F.col("last")).select("drawn", "first"))
        losers = claims.join(clash, "drawn").where(F.col("canonical") != F.col("first")).where("canonical != ''").select("canonical").distinct().checkpoint()
        if losers.isEmpty():
            people = drawn.where(F.col("entity").rlike(f"^(?:{NAME})$"))
            same = people.groupBy("surrogate").agg(F.min("whole").alias("first"), F.max("whole").alias("last")).where("first != last")
            same = people.join(same, "surrogate").where("whole != first").select("whole").distinct().withColumn("again", F.lit(1)).checkpoint()
            if same.isEmpty():
                return drawn.select("entity", "surrogate")
            given = (F.col("given") + F.coalesce("again", F.lit(0))).alias("given")
            own = own.join(same, "whole", "left").select("entity", "canonical", "attempt", "whole", given).checkpoint()
            continue
        again = losers.withColumn("again", F.lit(1))
        own = own.join(again, "canonical", "left").select("entity", "canonical", (F.col("attempt") + F.coalesce("again", F.lit(0))).alias("attempt"), "whole", "given").checkpoint()


def pseudonymise(documents: DataFrame, key: str, text: str = "text") -> DataFrame:
    """The same documents with every entity in ``text`` replaced; all columns and rows are kept.

    ``documents`` has ``doc_id``.  A null text stays null.
    """
    found = lambda column: F.when(column.rlike(HINT), F.regexp_extract_all(column, F.lit(ENTITY), F.lit(0)))
    # explode_outer: Spark would otherwise search each text twice
    inside = (documents.select("doc_id", F.explode_outer(found(F.col(text))).alias("entity"))
              .where("entity is not null").distinct())
    checkpoint_root(documents.sparkSession)
    inside = inside.checkpoint()
    replacement = (inside.join(surrogates(inside.select("entity").distinct(), key), "entity")
                   .groupBy(F.col("doc_id").alias("_replaced_id"))
                   .agg(F.map_from_entries(F.collect_set(F.struct("entity", "surrogate"))).alias("_replacements")))
    own = F.col(f"_row.`{text}`")
    between = F.split(own, ENTITY, -1)
    matched = F.concat(F.regexp_extract_all(own, F.lit(ENTITY), F.lit(0)), F.array(F.lit(None).cast("string")))
    replaced = F.array_join(F.zip_with(between, matched, lambda a, b: F.concat(a, F.coalesce(F.try_element_at("_replacements", b), F.lit("")))), "")
    # A row is one column here, so that none of its names can clash.
    rows = documents.select(F.struct("*").alias("_row"))
    joined = rows.join(replacement, F.col("_row.doc_id").eqNullSafe(F.col("_replaced_id")), "left")
    new = F.when(F.col("_replacements").isNotNull(), replaced).otherwise(own).alias(text)
    return joined.select(*[new if c == text else F.col(f"_row.`{c}`").alias(c) for c in documents.columns])


def document_surrogates(spark: SparkSession, folder: str, key: str = "corpus") -> DataFrame:
    """Every document of ``folder`` (``doc_id``, ``text``) without personal data."""
    return pseudonymise(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), key)
