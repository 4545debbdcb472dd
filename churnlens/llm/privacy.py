"""Personal data replaced by made-up data of the same kind, the same for the same person everywhere."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.storage import stored

#: Forms of address that tell the gender of the name after them.
FEMALE = "Mrs|Ms|Miss|Frau|Madame|Señora|Госпожа|г-жа"
MALE = "Mr|Herr|Monsieur|Señor|Господин|г-н"

_ALONE, _ENDS = r"(?<![\p{L}\p{N}])", r"(?![\p{L}\p{M}\p{N}])"
_TITLE = rf"(?:{FEMALE}|{MALE})(?:\.[\s\xA0]{{0,2}}|[\s\xA0]{{1,2}})"
_GAP = r"[ \xA0]{1,2}"
#: A word of a name: McDonald, O'Neill, Jean-Luc, Ki-moon; not the 's after it.
_WORD = r"(?=\p{Lu}\p{M}*+['’-]?\p{L})\p{Lu}[\p{L}\p{M}]*+(?:(?:-|['’](?!(?i:s|d|ll|re|ve|m|t)(?!\p{L})))\p{L}[\p{L}\p{M}]*+){0,9}+"
_INITIAL = r"\p{Lu}\."
#: What may stand before a word of a name and stays as it is.
_PARTICLES = rf"(?:(?:von|van|vom|zu|zur|der|den|ter|de|del|della|di|da|do|dos|du|la|las|le|los|y|e|bin|ibn|af|av){_GAP}|(?:al|el)-|[dl]['’]){{0,4}}+"
_NAME = rf"(?:{_INITIAL}(?:{_GAP})?){{0,4}}+{_PARTICLES}{_WORD}(?:{_GAP}(?:{_INITIAL}(?:{_GAP})?){{0,4}}+{_PARTICLES}{_WORD}){{0,3}}+"
TITLED = _TITLE + _NAME

_DATE = r"\d{1,2}([./-])\d{1,2}\1\d{2,4}(?![./-]?\d)"
_PHONES = [
    r"(?:\+\d{1,3}[ .-]?)?\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}",  # 293-555-9179
    r"\+\d(?:[ ./() -]{0,3}\d){7,14}",  # +44 20 7946 0958
    r"(?=(?:[ ./() -]{0,3}\d){9})\(?0\d{1,5}(?:[ ./() -]{1,3}\d{2,8}){1,5}",  # 01 23 45 67 89
    r"0[1-9]\d{8,9}",  # 0123456789
    r"\((?!(?:1[89]|20)\d\d\))\d{2,5}\)[ \xA0]?\d{2,5}(?:[ .-]\d{2,5}){1,3}",  # (11) 91234-5678
    r"\d{3}[ .-]\d{3}[ .-]\d{2}[ .-]\d{2}",  # 495 123-45-67
    r"\d{3}[ .-](?:\d{4}[ .-]\d{4}|\d{2}[ .-]\d{2}[ .-]\d{2})",  # 138 1234 5678, 912 34 56 78
]
#: Country codes of one and two digits; all others have three.
_COUNTRY = r"^(?:\+|00)\D*(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
_FORMS = [
    r"(?<![._%+-])[\p{L}\p{N}._%+-]{1,256}+@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",  # e-mail addresses
    r"(?<!\.)(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",  # IP addresses
    r"\d(?:[ -]?\d){12,18}" + _ENDS,  # card numbers
    rf"(?=[+(\d])(?!{_DATE})(?:{'|'.join(_PHONES)}){_ENDS}",  # phone numbers
    r"[0-9a-fA-F]{32,128}+" + _ENDS,  # keys and tokens
    TITLED,  # names with a form of address
]
#: The test for the start of a word stands before all forms, so that places within words fail at once.
MENTION = _ALONE + "(?:" + "|".join(_FORMS) + ")"

_SYLLABLES = {
    "latin": "ba de fi go lu ma ne ri so tu va le mi no ra se".split(),
    "cyrillic": "ба де фи го лу ма не ри со ту ва ле ми но ра се".split(),
    "greek": "βα δε φι γο λου μα νε ρι σο του βε λε μι νο ρα σε".split(),
}
#: After so many attempts a surrogate number is one digit longer than its entity, and again after each further four.
_SAME_LENGTH = 8


def _kind(mention: Column) -> Column:
    return (
        F.when(mention.contains("@"), "email")
        .when(mention.rlike(r"^(\d{1,3}\.){3}\d{1,3}$"), "ip")
        .when(mention.rlike(r"^[0-9a-fA-F]{32,}$"), "token")
        .when(mention.rlike(r"^\p{L}"), "name")
        .otherwise("number")
    )


def _gender(titled: Column) -> Column:
    return F.when(titled.rlike(rf"^(?:{FEMALE})(?!\p{{L}})"), "f ").otherwise("m ")


def _words(name: Column) -> Column:
    """The words and initials of a name, without its form of address."""
    return F.regexp_extract_all(F.regexp_replace(name, "^" + _TITLE, ""), F.lit(f"{_WORD}|{_INITIAL}"), F.lit(0))


def _people(text: Column) -> Column:
    """Gender and word for all words of the names that the text addresses, in their order."""
    titled = F.array_distinct(F.regexp_extract_all(text, F.lit(_ALONE + TITLED), F.lit(0)))
    return F.array_distinct(F.flatten(F.transform(titled, lambda t: F.transform(_words(t), lambda w: F.concat(_gender(t), w)))))


def _pattern(people: Column) -> Column:
    """``MENTION``, and the words of the addressed names wherever else they stand in the text."""
    words = F.filter(F.transform(people, lambda p: F.substring(p, F.lit(3), F.length(p))), lambda w: ~w.endswith("."))
    # Of two words that begin alike the longer one comes first.
    known = F.array_join(F.sort_array(F.array_union(words, F.transform(words, F.upper)), asc=False), "|")
    word = F.concat(F.lit("(?:"), known, F.lit(")" + _ENDS))
    more = F.concat(F.lit(f"(?:{_GAP}(?:{_INITIAL}(?:{_GAP})?){{0,4}}+{_PARTICLES}"), word, F.lit("){0,9}+"))
    return F.when(F.size(words) > 0, F.concat(F.lit(MENTION[:-1] + "|"), word, more, F.lit(")"))).otherwise(F.lit(MENTION))


def _entities(kind: Column, mention: Column, people: Column) -> Column:
    """The parts of a mention: what stands before each, its text, and what all its mentions have in common.

    A name has one part for each word, so that Mr. John Smith, Mr. Smith and
    John Smith agree.  Without a form of address it has the gender of the first
    person in the text who is addressed by its first word.
    """
    digits = F.regexp_replace(mention, r"\D", "")
    national = F.regexp_replace(F.regexp_replace(F.regexp_replace(mention, _COUNTRY, ""), r"\D", ""), "^0", "")
    phone = (F.length(digits) < 13) | mention.rlike(r"^(\+|00)")
    other = F.when(kind == "number", F.when(phone, national).otherwise(digits)).otherwise(F.lower(mention))

    title = F.regexp_extract(mention, "^" + _TITLE, 0)
    words = _words(mention)
    place = lambda gender: F.array_position(F.transform(people, F.lower), F.concat(F.lit(gender), F.lower(words[0])))
    female = (place("f ") > 0) & ((place("m ") == 0) | (place("f ") < place("m ")))
    gender = F.when(title != "", _gender(mention)).when(female, "f ").otherwise("m ")
    between = F.split(F.regexp_replace(mention, "^" + _TITLE, ""), f"{_WORD}|{_INITIAL}", -1)

    def part(word: Column, i: Column) -> Column:
        before = F.when(i == 0, F.concat(title, between[i])).when(between[i] == "", " ").otherwise(between[i])
        return F.struct(before.alias("before"), word.alias("part"), F.concat(gender, F.lower(word)).alias("entity"))

    whole = F.array(F.struct(F.lit("").alias("before"), mention.alias("part"), other.alias("entity")))
    return F.when(kind == "name", F.transform(words, part)).otherwise(whole)


def _surrogate(kind: Column, entity: Column, key: str, attempt: int) -> Column:
    """An entity of the same kind, drawn by a keyed hash."""
    drawn = F.sha2(F.concat_ws("\n", F.lit(key), kind, entity, F.lit(attempt)), 512)
    digits = F.translate(drawn, "abcdef", "274905")
    longer = 0 if attempt < _SAME_LENGTH else (attempt - _SAME_LENGTH) // 4 + 1
    # A phone number never starts with 0, so that a 0 written before a shorter one makes no two alike.
    dialled = F.when((F.length(entity) > 6) | F.lit(longer > 0), F.concat(F.translate(F.left(digits, F.lit(1)), "0", "6"), F.substring(digits, 2, 127))).otherwise(digits)
    letters = F.translate(drawn, "0123456789abcdef", "bcdfghjklmnprstv")

    def number(at: int) -> Column:
        return F.conv(F.substring(drawn, at, 4), 16, 10).cast("int")

    def shaped(text: Column) -> Column:
        """Letters for letters and digits for digits."""
        one = lambda stream, i: F.substring(stream, F.pmod(i, F.lit(128)) + 1, F.lit(1))
        shape = lambda c, i: F.when(c.rlike(r"\d"), one(digits, i)).when(c.rlike(r"\p{L}"), one(letters, i)).otherwise(c)
        return F.array_join(F.transform(F.split(text, ""), shape), "")

    def name() -> Column:
        """A name in the script of the entity, with an ending of its gender.

        Each attempt adds a syllable, so there are always more names than entities.
        """
        female = entity.startswith("f ")
        said = lambda script: F.array_join(
            F.transform(
                F.sequence(F.lit(1), F.lit(min(4 + attempt, 128))),
                lambda i: F.element_at(F.lit(_SYLLABLES[script]), F.conv(F.substring(drawn, i, F.lit(1)), 16, 10).cast("int") + 1),
            ),
            "",
        )
        latin = F.concat(said("latin"), F.when(female, "na").otherwise("n"))
        cyrillic = F.concat(said("cyrillic"), F.when(female, "на").otherwise("н"))
        greek = F.concat(said("greek"), F.when(female, "να").otherwise("νος"))
        scripts = F.when(entity.rlike(r"\p{IsCyrillic}"), cyrillic).when(entity.rlike(r"\p{IsGreek}"), greek)
        return F.concat(F.left(entity, F.lit(2)), scripts.otherwise(latin))

    octets = F.concat_ws(".", F.pmod(number(1), F.lit(223)) + 1, *(F.pmod(number(i), F.lit(256)) for i in (5, 9, 13)))
    email = F.concat(shaped(F.substring_index(entity, "@", 1)), F.lit("@"), F.substring(letters, 90, 8), F.lit(".example"))
    return (
        F.when(kind == "email", email)
        .when(kind == "ip", octets)
        .when(kind == "token", F.left(drawn, F.length(entity)))
        .when(kind == "name", name())
        .otherwise(F.left(dialled, F.length(entity) + longer))
    )


def _written(kind: Column, mention: Column, entity: Column, surrogate: Column) -> Column:
    """The surrogate in the format of the mention: its punctuation, country code and case.

    The digits that a longer surrogate has more than its entity stand before the first one.
    """
    after = lambda i: F.length(F.regexp_replace(F.substring(mention, i + 2, F.length(mention)), r"\D", ""))
    more = F.length(surrogate) - F.length(entity)
    fill = lambda c, i: (
        F.when(~c.rlike(r"\d") | (after(i) >= F.length(entity)), c)
        .when(after(i) == F.length(entity) - 1, F.left(surrogate, more + 1))
        .otherwise(F.substring(surrogate, F.length(surrogate) - after(i), F.lit(1)))
    )
    upper = (mention == F.upper(mention)) & (mention != F.lower(mention))
    name = F.substring(surrogate, F.lit(3), F.length(surrogate))
    return (
        F.when(kind == "number", F.array_join(F.transform(F.split(mention, ""), fill), ""))
        .when(kind == "name", F.when(upper & (F.length(mention) > 2), F.upper(name)).otherwise(F.initcap(name)))
        .when(upper, F.upper(surrogate))
        .otherwise(surrogate)
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """A surrogate for each (kind, entity), no two alike and none that is itself an entity.

    Where hashes collide the first entity keeps the surrogate, and the others
    draw again, in joins over all entities.  Names and numbers grow with the
    attempts, so that they cannot run out.
    """
    taken = entities.select("kind", F.col("entity").alias("surrogate"))
    waiting, given, attempt = entities, None, 0
    while given is None or not waiting.isEmpty():
        tried = stored(waiting.select("kind", "entity", _surrogate(F.col("kind"), F.col("entity"), key, attempt).alias("surrogate")))
        free = tried.join(taken, ["kind", "surrogate"], "left_anti")
        first = stored(free.groupBy("kind", "surrogate").agg(F.min("entity").alias("entity")))
        given = first if given is None else given.unionByName(first)
        taken = taken.unionByName(first.select("kind", "surrogate"))
        waiting = stored(tried.join(first, ["kind", "entity"], "left_anti").select("kind", "entity"))
        attempt += 1
    return given


def replace_personal_data(docs: DataFrame, key: str, count: str | None = "n_replaced") -> DataFrame:
    """The documents with e-mail, IP, card and phone numbers, tokens and names replaced.

    An entity gets the same surrogate in all documents, in the format of each
    mention; other entities get others.  Names are found after a form of
    address; from then on their words are replaced everywhere in that text, also
    alone or without it.  Each word of a name has a surrogate of its own, and an
    initial becomes a word.  The same ``key`` gives the same surrogates again.
    Keep it secret: whoever knows it can try out all phone numbers.

    All rows and columns stay.  The number of replaced mentions is added as the
    column ``count``, in place of one of that name, or not at all if it is None.
    Texts without mentions, null and empty ones stay as they are, equal texts stay
    equal, and a table without rows gives none.
    """
    if count is None:
        return replace_personal_data(docs.select(F.struct(*docs.columns).alias("row"), "text"), key).select(
            *(F.col("text" if c == "text" else f"row.`{c}`").alias(c) for c in docs.columns)
        )
    docs = docs.drop(count)
    text = F.col("text")
    clean = docs.filter(~F.coalesce(text.rlike(MENTION), F.lit(False))).withColumn(count, F.lit(0))
    hit = docs.filter(text.rlike(MENTION))
    # A text stands for itself here, so that rows may repeat an id.
    text_key = F.sha2(text, 256)
    found = hit.select(text_key.alias("of_text"), "text", _people(text).alias("people"))
    mentions = found.select("of_text", "people", F.posexplode(F.regexp_extract_all(text, _pattern(F.col("people")), F.lit(0))).alias("place", "mention"))
    parts = stored(
        mentions.withColumn("kind", _kind(F.col("mention")))
        .select("of_text", "place", "kind", F.posexplode(_entities(F.col("kind"), F.col("mention"), F.col("people"))).alias("at", "one"))
        .select("of_text", "place", "kind", "at", "one.*")
        .distinct()
    )
    given = assign_surrogates(stored(parts.select("kind", "entity").distinct()), key)
    written = F.concat("before", _written(F.col("kind"), F.col("part"), F.col("entity"), F.col("surrogate")))
    in_order = lambda edits: F.array_join(F.transform(F.array_sort(edits), lambda e: e["written"]), "")
    edits = (
        parts.join(given, ["kind", "entity"])
        .groupBy("of_text", "place")
        .agg(in_order(F.collect_list(F.struct("at", written.alias("written")))).alias("written"))
        .groupBy("of_text")
        .agg(F.array_sort(F.collect_list(F.struct("place", "written"))).alias("edits"))
    )
    # The row stays in one struct, so that none of its columns can clash with those of the edits.
    row = F.col("row")
    between = F.split(row["text"], _pattern(_people(row["text"])), -1)
    joined = F.array_join(F.zip_with(between, F.col("edits.written"), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    replaced = (
        hit.select(F.struct(*docs.columns).alias("row"), text_key.alias("text_key"))
        .join(edits, F.col("text_key") == F.col("of_text"))
        .select(*((joined if c == "text" else row[c]).alias(c) for c in docs.columns), F.size("edits").alias(count))
    )
    return clean.unionByName(replaced)
