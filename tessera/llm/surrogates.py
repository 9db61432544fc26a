"""Replacing personal data by keyed surrogates of the same kind and form.

Electronic and street addresses, numbers of many kinds and secrets are rewritten character by character within their
alphabets, through a keyed permutation of all strings of the same shape: equal entities get
equal surrogates everywhere, different ones stay different, and separators, case, script and
check digits survive.  E-mail surrogates end in the reserved domain ``.example``.

People named after a title or an introduction ("my name is") get names from a pool of their gender and script, word by
word, and the same words are replaced wherever else the text has them, so that a full name, a
surname alone and a mention without title still agree.  A pool is finite: name words of the
corpus that draw the same pool name are found and told apart by further names after a hyphen.

Without the key, surrogates cannot be traced back.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tessera.session import checkpoint_root
from tessera.sources.tables import read_table

DIGITS = "0123456789"
HEX = "0123456789abcdef"
ALPHABETS = [DIGITS, "abcdefghijklmnopqrstuvwxyz", "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþßÿ",
             "αβγδεζηθικλμνξοπρστυφχψω", "абвгдежзийклмнопрстуфхцчшщъыьэюя"]

# Titles by the gender they imply; "n" is for those that imply none.
TITLES = {
    "m": ["Mr", "Herr", "Herrn", "Señor", "Sr", "Don", "don", "Monsieur", "M", "Господин"],
    "f": ["Mrs", "Ms", "Miss", "Frau", "Fräulein", "Señora", "Sra", "Señorita", "Srta", "Doña", "doña", "Doctora", "Dra",
          "Profesora", "Professorin", "Madame", "Mme", "Mademoiselle", "Mlle", "Госпожа"],
    "n": ["Mx", "Dr", "Doctor", "Doktor", "Docteur", "Prof", "Professor", "Profesor", "Professeur", "Доктор", "Профессор"],
}
# What people introduce themselves with stands before a name as a title does.
INTRODUCTIONS = ["My name is", "Mein Name ist", "Ich heiße", "Je m'appelle", "Mon nom est", "Me llamo", "Mi nombre es", "Меня зовут"]
TITLES["n"] += INTRODUCTIONS
GENDERS = {t.lower(): g for g, titles in TITLES.items() for t in titles}
# Replacement names by script: given names of each gender, and surnames.
NAMES = {
    "latin": {
        "m": ["Adrian", "Bruno", "Daniel", "Elias", "Felix", "Hugo", "Jonas", "Leo", "Martin", "Oscar", "Paul", "Simon"],
        "f": ["Alma", "Clara", "Diana", "Elena", "Flora", "Greta", "Irene", "Julia", "Laura", "Marta", "Nora", "Sofia"],
        "n": ["Alex", "Charlie", "Dominique", "Jamie", "Kim", "Luca", "Noa", "Robin", "Sacha", "Sam", "Toni", "Yael"],
        "surname": ["Adler", "Berg", "Costa", "Duran", "Ferrer", "Garner", "Holt", "Keller", "Lang", "Marin", "Norden",
                    "Ortega", "Prado", "Quint", "Roth", "Serra", "Talbot", "Vidal", "Weber", "Zeller"],
    },
    "cyrillic": {
        "m": ["Антон", "Борис", "Виктор", "Глеб", "Денис", "Егор", "Иван", "Олег"],
        "f": ["Алла", "Вера", "Дарья", "Елена", "Инна", "Мария", "Нина", "Ольга"],
        "n": ["Валя", "Женя", "Паша", "Саша", "Слава", "Шура"],
        "surname": ["Белых", "Громов", "Зимин", "Котов", "Лавров", "Морозов", "Орлов", "Седых"],
    },
}

# Words that begin sentences or follow names, and are no names unless right behind a title.
COMMON_WORDS = frozenset("""
a after all also an and are as at because before but by can did do does for from had has have he her here his how i if in
is it its may my no not of on or our she so thank thanks that the their then there these they this those to was we were
what when where which while who why will with would yes yesterday you your jr ii iii iv phd md
aber als am an auch auf aus bei bis da danach dann das dem den der des die dies diese dieser doch ein eine er es für gestern
hat heute ich ihr ihre im ist ja mit nach nein nicht nun ob oder sein seine sie sind so und uns unser vom von vor war warum
was weil wenn wer wie wir wo zu zum zur
al algunos aquí aunque ayer como con cuando de del desde dice donde el ella ellos en entonces era es esta este esto estos
fue ha hay hoy la las le lo los más mi muy no nos para pero por porque que qué se si sin sobre su sus también tras un una y ya yo
alors après au aussi aux avant avec car ce cela ces cette chez comme dans depuis des donc du elle elles est et hier il ils
je les leur lorsque mais ne notre nous on ou où par parce pas pendant pour puis quand qui sa ses son sous sur tu une vous
""".split())
LOWER = "".join(c for c in map(chr, range(0x530)) if c.islower())
# Full titles also stand in lower or upper case; a single letter is a title only with its full stop.
SPELLINGS = sorted({t for ts in TITLES.values() for title in ts for t in ([title, title.lower(), title.upper()] if len(title) > 4 else [title])})
TITLE = "|".join(rf"{t}(?=\.)" if len(t) == 1 else t for t in SPELLINGS)
TITLE = rf"(?:{TITLE})(?!\w)"
# Most places in a text are ruled out by their first letter, long before word boundaries are looked at.
TITLE_INSIDE = rf"(?=[{''.join(sorted({t[0] for t in SPELLINGS}))}])\b{TITLE}"
WORD = r"[^\W\d_]+(?:[-'’](?![sS]\b)[^\W\d_]+)*"
# A capitalised word or initials.
NAME_WORD = rf"(?<!\w)(?![{LOWER}])(?:[^\W\d_]\.(?:[ -]?[^\W\d_]\.)*|{WORD})"
PARTICLES = ("(?:(?:von|vom|van|der|den|dem|de|del|della|di|da|do|dos|das|du|des|la|las|le|los|y|zu|zum|zur|ten|ter|bin|ibn|al)"
             r"\s{1,3}|[dl]['’])*")
TITLES_BEFORE = rf"(?:{TITLE}(?:\.\s{{0,3}}|\s{{1,3}})(?:(?:h\. ?c|med|phil|jur|rer|nat|pol|ing)\.\s{{1,3}})*)+"
NAME = (rf"(?<!\w){TITLES_BEFORE}{PARTICLES}(?!{TITLE}){NAME_WORD}"
        rf"(?:(?:[^\S\n]{{1,3}}|[^\S\n]?\n){PARTICLES}(?!{TITLE})(?!(?i:{'|'.join(sorted(COMMON_WORDS))})(?!\w|\.)){NAME_WORD})*")
IP = r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d)"
# What may stand before a further digit of a phone number; an address after a space is no part of it.
GAP = rf"(?:[ \u00a0\u202f](?!{IP})(?:[-‐‑–/] ?)?|[-‐‑–/] ?|\.)?"
DIGIT = rf"{GAP}\(?\d\)?"
PHONES = [
    # Area code in brackets.
    r"(?<!\w)(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\w)",
    rf"(?<!\w)(?:[78]{GAP})?\(\d{{2,5}}\)(?:{GAP}\d){{6,8}}(?!\w)",
    # Country code: numbers of fixed length first, so that a number after them stays apart.
    rf"(?<!\w)(?:\+|00)(?:1(?:{DIGIT}){{10}}|3[34](?:{GAP}\(0\))?(?:{DIGIT}){{9}}|4[14](?:{GAP}\(0\))?(?:{DIGIT}){{9,10}})(?!\w)",
    rf"(?<!\w)(?:\+\d|00[1-9])(?:{DIGIT}){{4,14}}(?!\w)",
    # France, in pairs; then area codes with a leading zero, as in Germany and Britain.
    rf"(?<![\w+])(?<!\d[.,/-])0[1-9](?:(?:{GAP[:-1]}\d\d){{4}}|\d{{8}})(?!\w)",
    rf"(?<![\w+])(?<!\d[.,/-])0[1-9]\d{{1,3}}(?:{GAP}\d){{5,9}}(?!\w)",
    # Spain; nine digits in threes are no part of a longer number.
    rf"(?<![\w+])(?<!\d[ .,/-])[6-9]\d\d(?:\d{{6}}| \d{{3}} \d{{3}}|-\d{{3}}-\d{{3}})(?!\w|[.,]\d|[ -](?!{IP})\d{{3}}(?!\d))",
    r"(?<![\w+])(?<!\d[.,/-])[6-9]\d\d(?:[ .-]\d\d){3}(?!\w)",
    r"(?<![\w+])(?<!\d[.,/-])[89]\d[ .-]\d{3}(?:[ .-]\d\d){2}(?!\w)",
    # North America.
    r"(?<![\w.-])(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}(?![\w-])",
]
HEX_GROUP, HEX_PAIR = "[0-9a-fA-F]{1,4}", "[0-9a-fA-F]{2}"
# All eight groups, or fewer around a double colon; digits tell the latter from names in programs.
IPV6 = (rf"(?<![\w:])(?=[0-9a-fA-F]{{1,4}}:)(?:{HEX_GROUP}(?::{HEX_GROUP}){{7}}|(?=[a-fA-F:]*\d)(?:{HEX_GROUP}:){{1,6}}(?::{HEX_GROUP}){{1,6}})"
        r"(?![\w:])")
MAC = rf"(?<![\w:-])(?={HEX_PAIR}[:-])(?:{HEX_PAIR}(?::{HEX_PAIR}){{5}}|{HEX_PAIR}(?:-{HEX_PAIR}){{5}})(?![\w:-])"
IBAN = r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
# Keys of well-known services begin with these letters.
KEY_PREFIX = r"(?:AKIA|ASIA|gh[opsru]_|xox[abprs]-|sk-|eyJ)"
ACCESS_KEY = rf"(?<!\w)(?=[AegsxA]){KEY_PREFIX}[\w-]{{16,}}(?:\.[\w-]+)*"
# Passport numbers and other secrets are known by what stands before them.
LABELLED = (r"(?<!\w)(?=[PRprast])(?:(?i:(?:reise)?pass(?:port)?|passeport|pasaporte)(?i:nummer| number| no| nr| n[°º]| número| numéro)?"
            r"[.:#]{0,2}\s{0,2}(?=[A-Z]*\d)[A-Z0-9]{6,9}"
            r"|(?i:api[_-]?key|secret|token|password)[\"']?\s?[=:]\s?[\"']?(?=[\w+/-]*\d)[\w+/-]{12,}=*)(?!\w)")
STREET_TYPES = ("Street|Avenue|Road|Lane|Drive|Boulevard|Court|Square|St|Ave|Rd|Blvd|Calle|Avenida|Plaza|Paseo")
STREET_ENDS = r"straße|strasse|str\.|gasse|allee|platz"
STREETS = [
    rf"(?<!\w)\d{{1,5}}[a-z]? (?:{NAME_WORD} ){{1,3}}(?:Street|Avenue|Road|Lane|Drive|Boulevard|Court|Square|(?:St|Ave|Rd|Blvd)\.)(?!\w)",
    rf"(?<!\w)\d{{1,4}}(?: ?bis)?,? (?:rue|avenue|boulevard|place|chemin|impasse) (?:(?:de la|de|du|des) |de l'|d')?{NAME_WORD}(?: {NAME_WORD}){{0,2}}",
    rf"(?<!\w)(?=[ACPacp])(?:[Cc]alle|[Aa]venida|[Pp]laza|[Pp]aseo) (?:(?:de la|de los|de|del) )?{NAME_WORD}(?: {NAME_WORD}){{0,2}},? \d{{1,4}}(?!\w)",
    rf"(?<!\w)(?![{LOWER}\d])[^\W\d_]+(?:{STREET_ENDS}) \d{{1,4}}[a-z]?(?!\w)",
]
# The parts of a street address that tell it from others: names and numbers.
STREET_PARTS = rf"\d+|(?<!\w)(?!(?:{STREET_TYPES})(?!\w))(?![{LOWER}])[^\W\d_]+?(?=(?:{STREET_ENDS})|(?!\w))"
# No entity begins inside a word, and what may follow depends on the first character; that rules out most patterns at once.
ENTITIES = re.compile(r"(?<!\w)(?:" + "|".join([
    r"(?P<email>(?<![\w.+-])[\w.+-]+@\w[\w-]*(?:\.\w[\w-]*)+)",
    r"(?=[\da-fA-F])(?:" + "|".join([
        r"(?P<secret>(?:[0-9a-f]{32,}|[0-9A-F]{32,})(?!\w))",
        rf"(?P<hex>{IPV6}|{MAC})",
    ]) + ")",
    r"(?=[\d+(])(?:" + "|".join([
        rf"(?P<ip>(?<![\w.]){IP})",
        # Short groups after 00 and a country code are a phone number.
        rf"(?P<card>(?<![\w+])(?!00[1-9]\d{{0,2}}[ -]\d{{1,3}}[ -])\d(?:(?: (?!{IP})|-)?\d){{12,18}}(?!\w))",
        rf"(?P<phone>{'|'.join(PHONES)})",
        r"(?P<ssn>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))",
        rf"(?P<house>{'|'.join(STREETS[:2])})",
    ]) + ")",
    r"(?=[^\W\d_])(?:" + "|".join([
        rf"(?P<access>{ACCESS_KEY})",
        rf"(?P<labelled>{LABELLED})",
        rf"(?P<iban>{IBAN})",
        rf"(?P<street>{'|'.join(STREETS[2:])})",
        rf"(?P<name>(?={TITLE_INSIDE}){NAME})",
    ]) + ")",
]) + ")")
# A text without any of these holds no entity.
HINT = re.compile(rf"[@\d]|{TITLE_INSIDE}|[a-fA-F]{{32}}|{HEX_PAIR}[:-]{HEX_PAIR}|{KEY_PREFIX}")
# In texts with titled names every capitalised word can be a further mention.
MENTIONS = re.compile(rf"{ENTITIES.pattern}|(?P<mention>(?<!\w)(?![{LOWER}]){WORD})")
# What inflection adds to names.
ENDINGS = ("s", "ого", "ому", "ыми", "ами", "ым", "ом", "ой", "ых", "ем", "а", "у", "ы", "е", "я", "ю")


def keyed_hash(key: bytes, *parts: object) -> int:
    message = "\x1f".join(map(str, parts)).encode("utf-8", "surrogatepass")
    return int.from_bytes(hashlib.blake2b(message, key=key, digest_size=32).digest(), "big")


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """A keyed one-to-one mapping of ``0 .. size - 1`` onto itself (a Feistel network with cycle walking)."""
    width = math.isqrt(size - 1) + 1 if size > 1 else 1
    height = -(-size // width)
    while True:
        down, across = divmod(value, width)
        for r in range(0, 8, 2):
            across = (across + wide_hash(key, width, kind, size, r, down)) % width
            down = (down + wide_hash(key, height, kind, size, r + 1, across)) % height
        value = down * width + across
        if value < size:
            return value


def wide_hash(key: bytes, size: int, *parts: object) -> int:
    """A keyed hash with enough bits for numbers below ``size``."""
    value = keyed_hash(key, *parts)
    for i in range(1, size.bit_length() // 256 + 1):
        value = value << 256 | keyed_hash(key, i, *parts)
    return value


def rewrite(text: str, key: bytes, kind: str, alphabets: list[str] = ALPHABETS) -> str:
    """Another string of the same shape: every character of an alphabet becomes one of the same alphabet and case.

    Different strings of one shape stay different; characters outside the alphabets stay as they are.
    """
    lowered = [c.lower() if len(c.lower()) == 1 else c for c in text]
    places = [(i, a) for i, c in enumerate(lowered) for a in alphabets if c in a]
    value, size = 0, 1
    for i, alphabet in places:
        value, size = value * len(alphabet) + alphabet.index(lowered[i]), size * len(alphabet)
    value = permute(value, size, key, kind)
    out = list(text)
    for i, alphabet in reversed(places):
        value, digit = divmod(value, len(alphabet))
        out[i] = alphabet[digit].upper() if text[i] != lowered[i] else alphabet[digit]
    return "".join(out)


def luhn(digits: str) -> int:
    """The remainder by which a card number misses its check digit; 0 for valid ones."""
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10


def put_digits(form: str, digits: str) -> str:
    left = iter(digits)
    return "".join(next(left) if c in DIGITS else c for c in form)


# A country code says where a number is valid, and a zero before the area code how it is dialled; both stay.
DIALLED = re.compile(r"(?:\+|00)(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})(?:\D{0,2}\(0\))?|\(?0")


def number_surrogate(kind: str, text: str, key: bytes) -> str:
    """Rewrite the digits of a number, however it is punctuated."""
    digits = "".join(c for c in text if c in DIGITS)
    if kind == "card":
        head = rewrite(digits[:-1], key, kind)
        # The last digit keeps a valid number valid, and others as wrong as they were.
        return put_digits(text, head + str((luhn(digits) - luhn(head + "0")) % 10))
    dialled = DIALLED.match(text) if kind == "phone" else None
    code = min(sum(c in DIGITS for c in dialled[0]) if dialled else 0, len(digits) - 4)
    return put_digits(text, digits[:code] + rewrite(digits[code:], key, kind))


def ip_surrogate(text: str, key: bytes) -> str:
    value = 0
    for part in text.split("."):
        value = value * 256 + int(part)
    value = permute(value, 1 << 32, key, "ip")
    return ".".join(str(value >> shift & 255) for shift in (24, 16, 8, 0))


def iban_surrogate(text: str, key: bytes) -> str:
    """Another account of the same country; valid check digits stay valid, and others as wrong as they were."""

    def check(country: str, account: str) -> int:
        return 98 - int("".join(str(int(c, 36)) for c in account + country + "00")) % 97

    plain = text.replace(" ", "")
    country, digits, account = plain[:2], int(plain[2:4]), plain[4:]
    other = rewrite(account, key, "iban")
    if 2 <= digits <= 98:
        digits = 2 + (digits - check(country, account) + check(country, other) - 2) % 97
    left = iter(f"{country}{digits:02d}{other}")
    return "".join(c if c == " " else next(left) for c in text)


def name_words(text: str) -> dict[str, str]:
    """The words of a titled name in lower case, without initials, and their roles; the last word is the surname."""
    head = re.match(TITLES_BEFORE, text)[0]
    gender = next((g for t in re.findall(TITLE, head) if (g := GENDERS[t.lower()]) != "n"), "n")
    words = [w.lower() for w in re.findall(NAME_WORD, text[len(head):]) if len(w) > 1 and not w.endswith(".")]
    return {w: "surname" if w == words[-1] else gender for w in words}


def script_of(word: str) -> str:
    return "cyrillic" if re.search("[а-яё]", word) else "latin"


def pool_name(role: str, word: str, key: bytes, number: int = 0) -> str:
    """The pool name that a word draws, never itself; ``number`` > 0 spells a further name after a hyphen."""
    pool = NAMES[script_of(word)][role]
    others = [n for n in pool if n.lower() != word]
    names = [others[keyed_hash(key, script_of(word), role, word) % len(others)]]
    while number:
        number, digit = divmod(number - 1, len(pool))
        names.append(pool[digit])
    return "-".join(names)


def name_surrogate(text: str, key: bytes, names: dict[str, tuple[str, int]]) -> str:
    """A titled name with other words; title, particles and spacing stay."""
    roles = name_words(text)

    def other(match: re.Match) -> str:
        word = match[0]
        if (low := word.lower()) not in roles:
            return rewrite(word, key, "initial")
        role, number = names.get(low, (roles[low], 0))
        name = pool_name(role, low, key, number)
        return name.upper() if word.isupper() else name

    head = re.match(TITLES_BEFORE, text)[0]
    return head + re.sub(NAME_WORD, other, text[len(head):])


def mention_surrogate(word: str, key: bytes, names: dict[str, tuple[str, int]]) -> str:
    """The surrogate of a word that a titled name of the same text has, inflected or in a compound too; others stay."""
    low = word.lower()
    if low in COMMON_WORDS:
        return word
    for ending in ("", *ENDINGS):
        stem = low.removesuffix(ending)
        if stem in names and low.endswith(ending) and (not ending or len(stem) > 2):
            role, number = names[stem]
            name = pool_name(role, stem, key, number) + ending
            return name.upper() if word.isupper() and len(word) > 1 else name
    return "-".join(mention_surrogate(part, key, names) for part in word.split("-")) if "-" in word else word


def surrogate(match: re.Match, key: bytes, names: dict[str, tuple[str, int]]) -> str:
    """The replacement of a found entity; ``names`` has role and number of the name words of the text."""
    kind, text = match.lastgroup, match[0]
    if kind == "email":
        return rewrite(text.lower(), key, kind) + ".example"
    if kind == "secret":
        return rewrite(text, key, kind, [HEX])
    if kind == "ip":
        return ip_surrogate(text, key)
    if kind == "hex":
        return rewrite(text, key, kind, [HEX])
    if kind == "iban":
        return iban_surrogate(text, key)
    if kind == "access":
        prefix = re.match(KEY_PREFIX, text)[0]
        return prefix + rewrite(text[len(prefix):], key, kind)
    if kind == "labelled":
        value = re.search(r"[\w+/-]+=*\Z", text)[0]
        return text[:-len(value)] + rewrite(value, key, kind)
    if kind in ("house", "street"):
        return re.sub(STREET_PARTS, lambda part: rewrite(part[0], key, kind), text)
    if kind == "name":
        return name_surrogate(text, key, names)
    if kind == "mention":
        return mention_surrogate(text, key, names)
    return number_surrogate(kind, text, key)


# Texts with names up to this number have their names sent to all tasks; beyond it, texts and names meet in a shuffle.
BROADCAST_TEXTS = 20_000
SPREAD = 16


def titled_names(docs: DataFrame, key: bytes) -> DataFrame:
    """Per text with titled names: ``text_key`` and a map from name word to its role and the number that tells it apart.

    A word has one role in all texts, the one it is seen in most.  Words of one script and role that
    draw the same pool name are numbered in keyed order from 0.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        title, name = re.compile(TITLE_INSIDE), re.compile(NAME)
        for batch in batches:
            rows = []
            for text_key, text in zip(batch.column("text_key").to_pylist(), batch.column("text").to_pylist(), strict=True):
                if not text or not title.search(text):
                    continue
                words = {w for m in name.finditer(text) for w in name_words(m[0]).items()}
                # Parts of a double name can be mentioned alone.
                words |= {(part, role) for w, role in words for part in w.split("-") if len(part) > 1}
                rows += [(text_key, w, role, "\x1f".join((script_of(w), role, pool_name(role, w, key))),
                          keyed_hash(key, "order", w) >> 193) for w, role in sorted(words)]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64(), *[pa.string()] * 3, pa.int64()], strict=True)],
                names=["text_key", "word", "role", "drawn", "order"])

    # The texts are searched once; what is found in them is small.
    words = docs.select(F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        found, "text_key bigint, word string, role string, drawn string, `order` bigint").distinct().checkpoint(eager=True)
    # A role without gender counts only where no other is known.
    roles = words.groupBy("word", "role", "drawn", "order").agg(F.count(F.lit(1)).alias("n")).groupBy("word").agg(
        F.max(F.struct(F.col("role") != "n", "n", "role", "drawn", "order")).alias("most"))
    # Few pool names are drawn by all words of a corpus, so each one's words are numbered range by range.
    placed = roles.select("word", "most.role", "most.drawn", "most.order").withColumn("range", F.shiftright("order", 53))
    ranges = placed.groupBy("drawn", "range").agg(F.count(F.lit(1)).alias("n"))
    ranges = ranges.withColumn("before", F.sum("n").over(Window.partitionBy("drawn").orderBy("range")) - F.col("n"))
    inside = Window.partitionBy("drawn", "range").orderBy("order", "word")
    numbered = placed.join(ranges, ["drawn", "range"]).withColumn("number", F.col("before") + F.row_number().over(inside) - 1)
    return (words.select("text_key", "word").distinct().join(numbered.select("word", "role", "number"), "word")
            .groupBy("text_key").agg(F.map_from_entries(F.collect_list(
                F.struct("word", F.struct("role", "number").alias("as")))).alias("names")).checkpoint(eager=True))


def replace_entities(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with the entities in ``text`` replaced by surrogates, columns unchanged.

    Texts without entities, empty and null ones stay as they are.  The result depends on the key, the
    text and, for the words of titled names, on the other names in ``docs``.
    """
    checkpoint_root(docs.sparkSession)
    names = titled_names(docs, key)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("rest")
                       if len(docs.columns) > 1 else F.lit(None).cast("struct<x:int>").alias("rest"),
                       "text", F.xxhash64("text").alias("text_key"))

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            known = batch.column("names")
            for i, text in enumerate(texts):
                if text and HINT.search(text):
                    names = {word: (said["role"], said["number"]) for word, said in known[i].as_py() or ()}
                    texts[i] = (MENTIONS if names else ENTITIES).sub(lambda m, names=names: surrogate(m, key, names), text)
            yield pa.RecordBatch.from_arrays([batch.column("rest"), pa.array(texts, pa.string())], names=["rest", "text"])

    if names.count() <= BROADCAST_TEXTS:
        joined = rows.join(F.broadcast(names), "text_key", "left")
    else:
        # A text that is repeated very often is spread over several tasks.
        spread = names.withColumn("_spread_", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
        joined = rows.withColumn("_spread_", F.spark_partition_id() % SPREAD).join(spread, ["text_key", "_spread_"], "left")
    joined = joined.select("rest", "text", "names")
    replaced = joined.mapInArrow(replace, f"rest {rows.schema['rest'].dataType.simpleString()}, text string")
    return replaced.select(*[F.col("text") if c == "text" else F.col(f"rest.`{c}`") for c in docs.columns])


# The key of published corpora is a secret of their owner; this one is for trials.
TRIAL_KEY = b"trial key, not a secret"


def document_surrogates(spark: SparkSession, root: str, key: bytes = TRIAL_KEY) -> DataFrame:
    """All documents with personal data replaced: ``doc_id`` and ``text``."""
    return replace_entities(read_table(spark, root, "documents").select("doc_id", "text"), key)
