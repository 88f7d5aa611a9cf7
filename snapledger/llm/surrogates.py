"""Personal data replaced by keyed surrogates of the same kind.

Emails, phone, card, account and social security numbers, IP addresses, long
hexadecimal keys and names of people are found by pattern. A name is
seen by a listed given name, a title or words that introduce one ("my name is"). Each distinct
value gets one surrogate for the whole corpus, derived from a secret key:

* Digits become digits and letters become letters of the same case and
  script; separators, a country prefix and the number of characters stay.
* A given name becomes another one of the same gender and script, by a keyed
  rotation of the list of names.
* A surname becomes a made-up one in the same script and gender form. It is
  also replaced where it stands alone in a document that has it after a given
  name or a title.

Two values never share a surrogate, and no surrogate is a value that occurs:
such cases are derived anew until none is left. Only distinct values and the
documents that hold them are shuffled; all others are passed through.

Defined results: null and empty texts, and those without personal data, stay
as they are; repeated rows get the same text; an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapledger.session import checkpoint_root

# Common given names by script and gender.
GIVEN_NAMES = {
    "latin female": "Alice Amelia Barbara Camille Carmen Caroline Charlotte Claire Dolores Elisabeth Emily Emma Frieda "
                    "Heike Jennifer Jessica Julia Katharina Laura Linda Lucia Margaret Maria Marie Mary Michelle "
                    "Monika Olivia Patricia Pilar Sabine Sarah Sofia Sophie Susan Ursula Aisha Amanda Amina Amy Ana "
                    "Andrea Angela Anita Anja Ann Anna Anne Antonia Ashley Beatriz Birgit Brenda Brigitte Catherine "
                    "Chantal Christina Christine Claudia Cristina Deborah Denise Diana Donna Elena Elizabeth Eva "
                    "Fatima Franziska Gabriele Hannah Helen Helga Ingrid Isabel Isabelle Jane Janet Joan Josefa Julie "
                    "Karen Karin Katherine Kathleen Kimberly Lakshmi Lea Lena Leila Lisa Lucie Manon Marta Martina "
                    "Melissa Mercedes Mei Nancy Nathalie Nicole Nina Nora Pamela Petra Priya Rachel Rebecca Renate "
                    "Rosa Ruth Samantha Sandra Sara Sharon Silvia Simone Stefanie Stephanie Sylvie Teresa Valerie "
                    "Yasmin Yuki Zoe",
    "latin male": "Alejandro Carlos Charles Christopher Daniel David Dieter Francisco Guillaume Heinrich Jacques James "
                  "Javier Johannes John Joseph Juan Jürgen Klaus Louis Luis Mark Matthew Michael Miguel Olivier Pablo "
                  "Paul Philippe Pierre Robert Stefan Thomas Wolfgang William Adam Ahmed Albert Alexander Ali "
                  "Andreas Andrew Anthony Antoine Antonio Arjun Benjamin Bernard Bernd Brian Bruno Christian Diego "
                  "Donald Edward Eric Ernst Felix Fernando Florian Frank François Friedrich George Gerhard Günter "
                  "Hans Hassan Henri Henry Hiroshi Ibrahim Jack Jacob Jan Jason Jean Jeffrey Jesús Jonas Jonathan "
                  "Jorge José Jörg Kevin Kenneth Kumar Laurent Lukas Manuel Marcel Marco Martin Max Mehmet Mohamed "
                  "Mohammed Muhammad Nicolas Omar Patrick Pedro Peter Philip Rafael Rahul Rajesh Ramón Richard "
                  "Roberto Roger Ronald Ryan Samuel Scott Sebastian Sergio Simon Stephen Steven Sven Timothy Tobias "
                  "Uwe Vincent Walter Werner Wei Yusuf",
    "cyrillic female": "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Алина Валентина Вера "
                       "Виктория Галина Дарья Евгения Ксения Лариса Людмила Марина Надежда Нина Полина София Юлия",
    "cyrillic male": "Александр Алексей Владимир Дмитрий Иван Михаил Николай Павел Сергей Юрий Андрей Антон Артём "
                     "Борис Виктор Григорий Денис Евгений Игорь Кирилл Константин Максим Никита Олег Пётр Роман",
}
TITLES = "Mr Mrs Ms Dr Prof Herr Frau Monsieur Madame Señor Señora"
# Letters by script and case; each letter is replaced by one of the same row.
ALPHABETS = ["0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
             "абвгдежзийклмнопрстуфхцчшщыэюя", "АБВГДЕЖЗИЙКЛМНОПРСТУФХЦЧШЩЭЮЯ",
             "αβγδεζηθικλμνξοπρστυφχψω", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ"]
SYLLABLES = {"latin": "ba be bo da de do fa fe ka ke ko la le li lo ma me mi mo na ne no pa pe ra re ro sa se so ta te to va ve vo wa we za zo",
             "cyrillic": "ба бе бо ва ве во га го да де до за зо ка ко ла ле ли ло ма ме ми мо на не но па пе ра ре ро са се со та те то ха ху ша"}

ALL_GIVEN = "|".join(" ".join(GIVEN_NAMES.values()).split())
# A whole surname: particles, apostrophes, inner capitals and second parts belong to it.
PARTICLES = "(?:(?:van|von|der|den|de|del|la|di|da|du|le|zu|bin|al) ){0,3}"
FAMILY = (PARTICLES + r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}{1,30}(?:\p{Lu}\p{Ll}{1,30}){0,3}"
          r"(?:-\p{Lu}\p{Ll}{1,30})?(?!\p{L})")
GIVEN = rf"(?<!\p{{L}})(?=\p{{Lu}}\p{{Ll}}{{1,20}} )(?:{ALL_GIVEN})(?= {FAMILY})"
# After these words comes a name, listed or not.
CUES = ("[Mm]y name is|Dear|Sincerely,|Best regards,|[Ii]ch heiße|[Mm]ein Name ist|[Ll]iebe|[Ll]ieber|[Jj]e m'appelle|[Mm]on nom est|"
        "[Mm]e llamo|[Mm]i nombre es|Estimado|Estimada|[Мм]еня зовут")
SURNAME = (rf"(?<= )(?:(?<=\p{{Lu}}\p{{L}}{{1,20}}\.? )(?<=(?<!\p{{L}})(?:{ALL_GIVEN}|(?:{TITLES.replace(' ', '|')})\.?) )"
           rf"(?!(?:{ALL_GIVEN}) \p{{Lu}}\p{{Ll}}){FAMILY}"
           rf"|(?<=(?:{CUES}) )(?!(?:{ALL_GIVEN}|{TITLES.replace(' ', '|')})(?!\p{{L}}))\p{{Lu}}\p{{Ll}}{{1,20}}(?= {FAMILY})"
           rf"|(?<=(?:{CUES}) \p{{Lu}}\p{{Ll}}{{1,20}} ){FAMILY})")
# Every name found stands in such a pair. This is far quicker to see than the conditions above are to test.
PAIR = rf"(?:\p{{Lu}}\p{{L}}{{1,20}}+|(?:{TITLES.replace(' ', '|')})\.) {PARTICLES}\p{{Lu}}"
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}"
HEX_KEY = r"(?<![0-9A-Za-z])(?=[a-f]{0,40}[0-9])[0-9a-f]{32,128}(?![0-9A-Za-z])"
IP_ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"
NUMBERS = [r"\+\d{1,3}[ .-]?\(?\d{1,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)",  # phone, international
           r"(?<![\d.+-])(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?!\d)",  # phone, national
           r"(?<![\d.,+-])0[1-9](?:[ .-]\d{2}){4}(?![.,-]?\d)",  # phone, French
           r"(?<![\d.,+-])(?:\(0\d{2,4}\) ?|0\d{2,4}[ /-])\d{3,8}(?:[ -]\d{2,5})?(?![.,-]?\d)",  # phone, German
           r"(?<![\d.,+-])[6-9]\d{2}(?: \d{3} \d{3}|(?: \d{2}){3})(?![.,-]?\d| \d)",  # phone, Spanish
           r"(?<![\d.,+-])8[ -]?\(?\d{3}\)?[ -]?\d{3}[ -]\d{2}[ -]\d{2}(?![.,-]?\d)",  # phone, Russian
           r"(?<![\d.-])\d{4}[ -]?\d{4}[ -]?\d{4}[ -]?\d{1,7}(?![\d.]?\d)",  # card
           r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",  # social security
           r"(?<![0-9A-Z])[A-Z]{2}\d{2}(?: ?\d{4}){3,7}(?: ?\d{1,4})?(?!\d)"]  # bank account
CODES = "|".join([EMAIL, HEX_KEY, IP_ADDRESS, *NUMBERS])  # each has a digit or an @
PEOPLE = f"{SURNAME}|{GIVEN}"
PERSONAL = f"{CODES}|{PEOPLE}"


def one_of(choices: list[str], number: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, choices)), (F.pmod(number, F.lit(len(choices))) + 1).cast("int"))


def keyed_number(key: str, value: Column, *more: Column | str) -> Column:
    """A number below 2^60 that only the key's owner can derive from the value."""
    mixed = F.sha2(F.concat_ws("\x00", F.lit(key), *[F.lit(m) if isinstance(m, str) else m.cast("string") for m in more], value), 256)
    return F.conv(F.substring(mixed, 1, 15), 16, 10).cast("long")


def same_shape(value: Column, stream: Column, keep: Column) -> Column:
    """Replace each digit and letter after the first `keep` characters by one of its kind.

    `stream` is hexadecimal text; two of its digits choose each character.
    """
    def other(char: Column, at: Column) -> Column:
        code = F.conv(F.substring(stream, F.pmod(at * 2, F.lit(126)) + 1, F.lit(2)), 16, 10).cast("int") + at
        out = F.when(at < keep, char)
        for letters in ALPHABETS:
            chosen = F.substring(F.lit(letters), (F.pmod(code, F.lit(len(letters))) + 1).cast("int"), F.lit(1))
            out = out.when(F.instr(F.lit(letters), char) > 0, chosen)
        lower = F.substring(F.lit(ALPHABETS[1]), (F.pmod(code, F.lit(26)) + 1).cast("int"), F.lit(1))
        return out.when(char.rlike(r"\p{L}"), F.when(char == F.upper(char), F.upper(lower)).otherwise(lower)).otherwise(char)

    return F.array_join(F.transform(F.split(value, ""), other), "")


def surrogate(value: Column, key: str, attempt: Column) -> Column:
    """The replacement of a found value that isn't a given name."""
    text = lambda *parts: F.sha2(F.concat_ws("\x00", F.lit(key), attempt.cast("string"), *parts), 512)
    number = lambda label: keyed_number(key, value, attempt, label)
    host = F.substring_index(value, "@", -1)
    ending = F.regexp_extract(host, r"\.(com|net|org)$", 1)
    email = F.concat(same_shape(F.substring_index(value, "@", 1), text(value), F.lit(0)), F.lit("@"),
                     same_shape(F.substring_index(host, ".", 1), F.sha2(F.concat(F.lit(key), host), 512), F.lit(0)),
                     F.lit(".example."), F.when(ending == "", "com").otherwise(ending))
    octets = [F.pmod(number(str(k)), F.lit(254 if k in (0, 3) else 256)) + (1 if k in (0, 3) else 0) for k in range(4)]
    hexadecimal = F.substring(F.concat(text(value), text(value, F.lit("more"))), F.lit(1), F.length(value))
    names = {}
    for script, syllables in SYLLABLES.items():
        parts = [one_of(syllables.split(), number(str(k))) for k in range(5)]
        names[script] = F.initcap(F.concat(*parts[:3], F.when(attempt > 2, parts[3]).otherwise(""),
                                           F.when(attempt > 4, parts[4]).otherwise("")))
    cyrillic = F.concat(names["cyrillic"], F.when(value.rlike("[ая]$"), "ва").otherwise("в"))
    prefix = F.length(F.regexp_extract(value, r"^(?:\+\d{1,3}(?=[ .(-])|\+\d|[A-Z]{2}|\d(?=\d{3}))", 0))
    return (F.when(value.contains("@"), email)
            .when(value.rlike(rf"^{IP_ADDRESS}$"), F.concat_ws(".", *[o.cast("string") for o in octets]))
            .when(value.rlike(f"^{HEX_KEY}$"), hexadecimal)
            .when(value.rlike(r"^\p{IsCyrillic}"), cyrillic)
            .when(value.rlike(r"^\p{L}\p{Ll}"), F.concat(names["latin"], one_of(["n", "r", "l", "s"], number("end"))))
            .otherwise(same_shape(value, text(value), prefix)))


def other_given_name(value: Column, key: str) -> Column:
    """The given name a keyed number of places further in its list, null for other values."""
    out = F.lit(None).cast("string")
    for group, names in GIVEN_NAMES.items():
        names = names.split()
        shift = F.pmod(keyed_number(key, F.lit(group)), F.lit(len(names) - 1)) + 1
        place = F.array_position(F.array(*map(F.lit, names)), value) - 1
        out = F.coalesce(out, F.when(place >= 0, one_of(names, place + shift)))
    return out


def distinct_surrogates(values: DataFrame, key: str, rounds: int = 50) -> DataFrame:
    """(value, surrogate) with no surrogate used twice or found among the values."""
    checkpoint_root(values.sparkSession)
    given = other_given_name(F.col("value"), key)
    found = values.select("value").distinct().select("value", given.alias("given")).checkpoint()
    known = found.select(F.col("value").alias("surrogate"), F.lit(True).alias("occurs"))
    state = found.where(F.col("given").isNull()).select("value", F.lit(0).alias("attempt"))
    same = Window.partitionBy("surrogate").orderBy("attempt", "value")
    for _ in range(rounds):
        tried = (state.select("value", "attempt", surrogate(F.col("value"), key, F.col("attempt")).alias("surrogate"))
                 .join(known, "surrogate", "left")
                 .withColumn("clash", (F.row_number().over(same) > 1) | F.col("occurs").isNotNull()).checkpoint())
        if tried.where("clash").isEmpty():
            return (tried.select("value", "surrogate")
                    .union(found.where(F.col("given").isNotNull()).select("value", F.col("given"))))
        state = tried.select("value", (F.col("attempt") + F.col("clash").cast("int")).alias("attempt"))
    raise RuntimeError(f"surrogates still clash after {rounds} rounds; the format leaves too few values")


def pseudonymize(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """`docs` with the personal data in its column `text` replaced; n_chars follows if there is one."""
    checkpoint_root(docs.sparkSession)
    body = F.col(text)
    # Most texts have neither digit nor @ nor two names, which is quicker to see than the whole pattern is to try.
    paired = body.rlike(PAIR)
    personal = F.coalesce((body.rlike("[0-9@]") & body.rlike(CODES)) | (paired & body.rlike(PEOPLE)), F.lit(False))
    surnames = F.array_distinct(F.regexp_extract_all(body, F.lit(SURNAME), F.lit(0)))
    pattern = F.when(~paired, CODES).when(F.size(surnames) > 0, F.concat(
        F.lit(PERSONAL + r"|(?<!\p{L})(?:"), F.array_join(surnames, "|"), F.lit(r")(?!\p{L})"))).otherwise(PERSONAL)
    digest = F.sha2(body, 256)
    held = (docs.where(personal).select(digest.alias("digest"), F.regexp_extract_all(body, pattern, F.lit(0)).alias("found"))
            .dropDuplicates(["digest"]).checkpoint())
    mentions = held.select("digest", F.posexplode("found").alias("at", "value"))
    mapping = distinct_surrogates(mentions.select("value"), key)
    new = (mentions.join(mapping, "value").groupBy("digest")
           .agg(F.array_sort(F.collect_list(F.struct("at", "surrogate"))).alias("_new"))
           .select(F.col("digest").alias("_digest"), F.col("_new.surrogate").alias("_new")))
    changed = docs.where(personal).join(new, digest == F.col("_digest"))
    between = F.split(body, pattern, -1)
    joined = F.array_join(F.zip_with(between, F.col("_new"), lambda gap, word: F.concat(gap, F.coalesce(word, F.lit("")))), "")
    fresh = {text: joined, "n_chars": F.char_length(joined).cast("long")}
    changed = changed.select(*[fresh[c].alias(c) if c in fresh else F.col(f"`{c}`") for c in docs.columns])
    return docs.where(~personal).union(changed)


def pseudonymized_documents(spark: SparkSession, tables_dir: str, key: str = "local trial key") -> DataFrame:
    """Every document with surrogates for its personal data.

    Pass a secret key of your own: whoever knows it can test guesses of the originals.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pseudonymize(docs.select("doc_id", "text"), key)
