"""Surrogates for personal data: keyed replacements of the same type.

Detected addresses, numbers and names are replaced by others that look alike:
digits by digits, vowels by vowels, capitals by capitals, in the same script
and punctuation, card numbers with the same checksum, given names by given
names of the same gender. The replacement is a keyed permutation of all
strings of that form that leaves none in its place, so the same person gets
the same surrogate in every document, two persons never share one, and nobody
keeps their own. Where a replacement could meet a listed given name, it is
checked and moved on. Numbers and addresses are brought to one form first: a
phone number with or without spaces is the same number.

Persons are found by title, by given name, and by what stands around a name:
a label, an introduction, a greeting or the person's own address. Every other
mention of a name found in a text is then replaced in the same way.

Most texts hold nothing of most kinds, and looking for signs of a kind in a whole
batch of texts takes far less time than the search itself. So each text is searched
only for the kinds it has signs of.

Each text is handled by itself in Spark tasks; without the key the
originals cannot be recovered.
"""

from __future__ import annotations

import functools
import hashlib
import re
import unicodedata
from collections.abc import Collection, Iterator
from math import isqrt, prod

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Characters that replace each other: digits, and per script vowels and
# consonants, those with the same accent among themselves.
_SETS = (
    "0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz",
    "áéíóú", "àèìòù", "âêîôû", "äëïöü", "ãõ", "åæøœ", "āēīōū", "ąęįų", "ěů", "őű", "çñ", "čďňřšťž", "ćńśýź", "łđðþ", "ğş",
    "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "αεηιουω", "άέήίόύώ", "βγδζθκλμνξπρστφχψ",
)
_ALPHABETS = {c: s for group in _SETS for s in {group, group.upper()} for c in s}
# Common given names by gender and script.
GIVEN_NAMES = {
    ("f", "latin"): "Alice Amelia Andrea Anna Barbara Carmen Charlotte Chloe Clara Claudia Elena Elizabeth Emily Emma Eva Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lisa Lucia Margaret Maria Marie Martha Mary Monika Nicole Olivia Patricia Petra Sandra Sarah Sofia Sophie Susan Teresa Ursula".split(),
    ("m", "latin"): "Adam Alexander Andrew Anthony Carlos Charles Christian Daniel David Diego Edward Felix Francisco George Hans Henry Hugo Jack Jacques James Jean John Jorge Joseph Juan Karl Kevin Klaus Louis Luis Manuel Mark Martin Matthew Michael Miguel Paul Pedro Peter Pierre Richard Robert Stefan Thomas William Wolfgang".split(),
    ("f", "cyrillic"): "Анастасия Анна Валентина Вера Галина Дарья Екатерина Елена Ирина Людмила Марина Мария Надежда Наталья Ольга Светлана Татьяна Юлия".split(),
    ("m", "cyrillic"): "Александр Алексей Андрей Борис Виктор Владимир Дмитрий Иван Игорь Михаил Николай Олег Павел Пётр Сергей Фёдор Юрий".split(),
}
_NAMES = {name: names for names in GIVEN_NAMES.values() for name in names}
_TITLES = r"(?:Mr|Mrs|Ms|Miss|Sir|Dr|Prof|Professor|Herrn?|Frau|Monsieur|Madame|Mme|Mlle|Señor|Señora|Señorita|Sra?|Srta|Господин|Госпожа)"
# The capitals of the Latin, Greek and Cyrillic scripts.
_CAPITAL = f"[{''.join(c for c in map(chr, range(0x530)) if c.isupper())}]"
_PLAIN = rf"{_CAPITAL}[^\W\d_]+"
_WORD = rf"(?:{_CAPITAL}['’])?{_PLAIN}(?:-{_PLAIN})*"
_PARTICLES = r"(?:(?:von|van|vom|zu|de|der|den|del|della|di|da|dos|du|la|le|el|al|bin|ibn|ter)[ ])*"
_GIVEN = rf"(?:{'|'.join(_NAMES)})(?![^\W\d_])(?:-{_PLAIN})*"
_MORE = rf"(?:(?:{_GIVEN}|{_CAPITAL}\.)[ ])*{_PARTICLES}{_WORD}"
_FULL = rf"{_WORD}(?:[ ]{_CAPITAL}\.)*[ ]{_PARTICLES}{_WORD}"
# What comes before a name, whatever the name is.
_INTRODUCTIONS = (
    r"(?:[Mm]y name is|[Mm]ein Name ist|[Ii]ch heiße|[Jj]e m['’]appelle|[Mm]e llamo|[Mm]i nombre es|[Мм]еня зовут"
    r"|(?:Best|Kind|Warm) regards,|Sincerely,|Grüßen?,?|Cordialement,|Atentamente,|Saludos,)"
)
_LABELS = r"(?:[Nn]ame|Nom|Nombre|Имя|ФИО|Customer|Patient|Patientin|Kunde|Kundin|Client|Cliente|Contact|Signed)[ ]?:"
_GREETINGS = r"(?:Dear|Hi|Hello|Lieber?|Hallo|Cher|Chère|Bonjour|Querid[oa]|Hola)[ ]"
_BEFORE_NAME = re.compile(rf"\b(?:{_INTRODUCTIONS}\s+|{_LABELS}[ ]*)(?P<name>{_FULL}|{_WORD})")
_GREETED = re.compile(rf"\b{_GREETINGS}(?P<name>{_FULL}|{_WORD})(?=[,!])")
_ADDRESSED = re.compile(rf"\b(?P<name>{_FULL})(?=,?[ ]?[<(\[]?(?:mailto:)?[\w.%+-]+@)")
_PAIR = re.compile(rf"(?=\b(?P<name>(?P<first>{_PLAIN})[ ](?P<last>{_PLAIN}))\b)")
# Capitalised words that may stand where a name does, or right behind one.
_NO_NAMES = frozenset(
    "Sir Madam All Everyone Team Friends Colleagues Customer Customers There World Support Sales The This That He She It They We You And But"
    " In On At For Contact Email Mail Write Please Damen Herren Kunde Kundin Kollegen Alle Der Die Das Er Sie Es Und Aber Welt Tous Toutes"
    " Le La Les Il Elle Client Cliente Clientes Amigos Todos El Los Las".split()
)
# Common Chinese family names, and what stands before or after a Chinese name.
_FAMILIES = (
    "王李张刘陈杨黄赵吴周徐孙马朱胡郭何高林罗郑梁谢宋唐许韩冯邓曹彭曾肖田董袁潘于蒋蔡余杜叶程苏魏吕丁任沈姚卢姜崔钟谭陆汪范金石廖贾夏韦付方白邹孟熊秦邱江尹薛闫段雷侯龙史陶黎贺顾毛郝龚邵万钱严"
)
_HAN = "[\u4e00-\u9fff]"
_CHINESE_LABELS = "(?:姓名|联系人|收件人|客户|患者|我叫|我的名字是|名字叫)"
_CHINESE_TITLES = "(?:先生|女士|小姐|太太|教授|医生|老师|经理|同学)"
_CHINESE = re.compile(
    rf"{_CHINESE_LABELS}[ ：:]*(?P<labelled>[{_FAMILIES}](?:{_HAN}{{1,2}}?(?=(?!{_HAN})|[的来是住在和于今也])|{_HAN}{{2}}))"
    rf"|(?P<titled>[{_FAMILIES}]{_HAN}{{0,2}}?)(?={_CHINESE_TITLES})"
)
# Country calling codes of one and two digits; all others have three.
_COUNTRY = r"(?:1|7|20|27|30|31|32|33|34|36|39|40|41|43|44|45|46|47|48|49|51|52|53|54|55|56|57|58|60|61|62|63|64|65|66|81|82|84|86|90|91|92|93|94|95|98|\d{3})"
_ABROAD = re.compile(rf"(?:\+|00)(?P<country>{_COUNTRY})(?:[ ./-]*\(0\))?")
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_PHONE = re.compile(
    r"(?<![\w+])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{3})[ .-]\d{3}[ .-]\d{4}(?!\d)"
    # With a country code: up to 15 digits in groups of any size.
    r"|(?:\+[1-9]|00[1-9](?=\d{0,2}[ .-]))(?:[ .()/-]{0,2}\d){7,14}(?!\d)"
    # With a leading zero and an area code, but no date and no social security number.
    r"|(?!\d\d[ /-]\d\d[ /-](?:19|20)\d\d|\d{3}-\d\d-\d{4})(?=\(?\d{2,5}\)?[ /-])\(?0[1-9](?:(?:\)[ ]?|[ /-])?\d){7,9}(?![\d:]))"
)
# Kind, pattern.
KINDS = (
    ("email", re.compile(r"(?<![\w.%+-])[\w.%+-]+@[\w-]+(?:\.[\w-]+)+")),
    ("iban", re.compile(r"(?<![^\W_])[A-Z]{2}\d{2}(?:[ ]?[A-Z\d]{4}){2,7}(?:[ ]?[A-Z\d]{1,3})?(?![^\W_])", re.ASCII)),
    ("ip", re.compile(rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)")),
    ("phone", _PHONE),
    ("ssn", re.compile(r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])")),
    ("card", re.compile(r"(?<![\d+])\d(?:[ -]?\d){12,18}(?!\d)")),
    ("person", re.compile(rf"\b(?={_CAPITAL})(?:(?:{_TITLES}\.?[ ])+{_MORE}(?:[ ]{_PARTICLES}{_WORD})?|{_GIVEN}[ ]{_MORE})")),
)
# Signs without which a search finds nothing, in the syntax of Arrow: each kind's, and those of the names that context gives away.
SIGNS = {
    "email": "@",
    "iban": "[A-Z]{2}[0-9]{2}",
    "ip": r"\p{Nd}(?:\.\p{Nd}{1,3}){3}",
    "phone": r"\p{Nd}(?:[ .()/-]{0,2}\p{Nd}){7}",
    "ssn": r"\p{Nd}{3}-\p{Nd}{2}-\p{Nd}{4}",
    "card": r"\p{Nd}(?:[ -]?\p{Nd}){12}",
    "person": rf"{_TITLES}[. ]|(?:{'|'.join(_NAMES)})[ -]",
    "introduced": f"{_INTRODUCTIONS}|{_LABELS}",
    "greeted": _GREETINGS,
    "chinese": f"{_CHINESE_LABELS}|{_CHINESE_TITLES}",
}
# Texts that are looked through for signs at a time.
_SLICE = 1000

_TITLED = re.compile(rf"(?:{_TITLES}\.?[ ])*")
# Words of a name but for particles such as "von".
_NAME_PART = re.compile(rf"(?<![^\W\d_]){_CAPITAL}[^\W\d_]*|{_HAN}+")


@functools.cache
def _replaceable(char: str) -> str | None:
    """The characters that may replace ``char``, or None if it stays.

    Letters outside the listed sets are replaced by letters of the same case from
    the same part of their script.
    """
    if char in _ALPHABETS or not char.isalpha():
        return _ALPHABETS.get(char)
    kind, start = unicodedata.category(char), ord(char) & ~127
    near = (c for c in map(chr, range(start, start + 128)) if unicodedata.category(c) == kind and c not in _ALPHABETS)
    found = "".join(c for c in near if c in (c.upper().lower(), c.lower().upper()) and len(c.upper()) == 1)
    return found if char in found else None


def permuted(number: int, size: int, key: bytes, tweak: str, back: bool = False) -> int:
    """A keyed permutation of the numbers below ``size``, or its inverse."""
    a = isqrt(size - 1) + 1 if size > 1 else 1
    b = -(-size // a)

    def mix(step: int, half: int) -> int:
        text = f"{tweak}\0{size}\0{step}\0{half}".encode("utf-8", "surrogatepass")
        return int.from_bytes(hashlib.blake2b(text, key=key, digest_size=32).digest(), "little")

    while True:
        left, right = divmod(number, b)
        for step in range(6, -2, -2) if back else range(0, 8, 2):
            if back:
                right = (right - mix(step + 1, left)) % b
                left = (left - mix(step, right)) % a
            else:
                left = (left + mix(step, right)) % a
                right = (right + mix(step + 1, left)) % b
        number = left * b + right
        if number < size:
            return number


def moved(number: int, size: int, key: bytes, tweak: str) -> int:
    """A keyed permutation that leaves no number in its place, if there are two or more."""
    return permuted((permuted(number, size, key, tweak, back=True) + 1) % size, size, key, tweak)


def alike(text: str, key: bytes, kind: str) -> str:
    """``text`` with every letter and digit replaced by one of its set."""
    sets = [_replaceable(c) for c in text]
    form = "".join(s[0] if s else c for c, s in zip(text, sets, strict=True))
    number, used = 0, [s for s in sets if s]
    for c, s in zip(text, sets, strict=True):
        number = number * len(s) + s.index(c) if s else number
    number, out = moved(number, prod(map(len, used)), key, f"{kind}\0{form}"), []
    for c, s in zip(reversed(text), reversed(sets), strict=True):
        number, at = divmod(number, len(s)) if s else (number, 0)
        out.append(s[at] if s else c)
    return "".join(reversed(out))


def _checksum(digits: list[int]) -> int:
    """The last digit that makes a card number valid."""
    return -sum(d if i % 2 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10


def _valid_card(text: str) -> bool:
    digits = [int(c) for c in text if c.isdigit()]
    return _checksum(digits[:-1]) == digits[-1]


def _card(digits: str, key: bytes) -> str:
    head = digits[0] + alike(digits[1:-1], key, "card" + digits[0])
    return f"{head}{_checksum([int(c) for c in head])}"


def _iban_check(country: str, account: str) -> int:
    """The check digits of an account number in a country."""
    return 98 - int("".join(str(int(c, 36)) for c in account + country + "00")) % 97


def _valid_iban(text: str) -> str:
    """The start of ``text`` that is a valid number, or nothing; what follows may look like one more group."""
    while text:
        plain = text.replace(" ", "")
        if len(plain) > 14 and _iban_check(plain[:2], plain[4:]) == int(plain[2:4]):
            return text
        text = text.rpartition(" ")[0]
    return text


def _laid_out(text: str, signs: str) -> str:
    """``signs`` with the spaces and punctuation of ``text``."""
    following = iter(signs)
    return "".join(next(following) if c.isalnum() else c for c in text)


def _phone(text: str, key: bytes) -> str:
    """Country code and leading zero stay. Numbers grouped 3-3-4 without either belong to country 1."""
    if abroad := _ABROAD.match(text):
        country, start = abroad["country"], abroad.end()
    else:
        country, start = ("0", text.index("0") + 1) if text.lstrip("(").startswith("0") else ("1", 0)
    digits = "".join(c for c in text[start:] if c.isdigit())
    return text[:start] + _laid_out(text[start:], alike(digits, key, "phone" + country))


def _email(text: str, key: bytes) -> str:
    """The same for capitals and small letters; the top-level domain stays."""
    lower = text.lower() if len(text.lower()) == len(text) else text
    local, domain = lower.split("@")
    *parts, top = domain.split(".")
    new = f"{alike(local, key, 'local')}@{'.'.join(alike(p, key, 'domain') for p in parts)}.{top}"
    return "".join(n.upper() if c.isupper() else n for c, n in zip(text, new, strict=True))


def _name(word: str, key: bytes) -> str:
    if len(word) > 1 and word.isupper() and word.capitalize().upper() == word:
        return _name(word.capitalize(), key).upper()
    if word[0] in _FAMILIES:
        family = _FAMILIES[moved(_FAMILIES.index(word[0]), len(_FAMILIES), key, "family")]
        return family + (alike(word[1:], key, "name") if word[1:] else "")
    if word in _NAMES:
        names = _NAMES[word]
        return names[moved(names.index(word), len(names), key, "given")]
    while (word := alike(word, key, "name")) in _NAMES:
        pass  # a listed name is somebody else's surrogate
    return word


def surrogate(kind: str, text: str, key: bytes) -> str:
    """The replacement of one entity."""
    if kind == "email":
        return _email(text, key)
    if kind == "ip":
        number = functools.reduce(lambda n, octet: n * 256 + int(octet), text.split("."), 0)
        return ".".join(map(str, moved(number, 1 << 32, key, "ip").to_bytes(4, "big")))
    if kind == "phone":
        return _phone(text, key)
    if kind == "card":
        return _laid_out(text, _card("".join(c for c in text if c.isdigit()), key))
    if kind == "iban":
        plain = text.replace(" ", "")
        account = alike(plain[4:], key, "iban" + plain[:2])
        return _laid_out(text, f"{plain[:2]}{_iban_check(plain[:2], account):02d}{account}")
    if kind == "person":
        start = _TITLED.match(text).end()
        return text[:start] + _NAME_PART.sub(lambda m: _name(m[0], key), text[start:])
    return alike(text, key, kind)


def signs(texts: pd.Series) -> Iterator[frozenset[str]]:
    """The names of the ``SIGNS`` that occur in each text."""
    for first in range(0, len(texts), _SLICE):
        column = pa.array(texts.iloc[first : first + _SLICE], pa.string(), from_pandas=True)
        occurs = [pc.match_substring_regex(column, sign).to_pylist() for sign in SIGNS.values()]
        for row in zip(*occurs, strict=True):
            yield frozenset(name for name, there in zip(SIGNS, row, strict=True) if there)


def _named_by_context(text: str, addresses: list[str], seen: Collection[str]) -> Iterator[tuple[int, int]]:
    """Names without a title or listed given name that their surroundings give away."""
    patterns = ((_BEFORE_NAME, "introduced" in seen), (_GREETED, "greeted" in seen), (_ADDRESSED, addresses))
    for m in (m for pattern, likely in patterns if likely for m in pattern.finditer(text)):
        if _NO_NAMES.isdisjoint(m["name"].split(" ")):
            yield m.span("name")
    owners = {re.sub(r"[\W\d_]", "", address.split("@")[0]).lower() for address in addresses}
    for m in _PAIR.finditer(text) if owners else ():
        a, b = m["first"].lower(), m["last"].lower()
        if not owners.isdisjoint((a + b, b + a, a[0] + b, a + b[0], b + a[0])):
            yield m.span("name")
    for m in _CHINESE.finditer(text) if "chinese" in seen else ():
        yield m.span(m.lastgroup)


def _without_overlaps(found: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    order = {kind: i for i, (kind, *_) in enumerate(KINDS)}
    kept: list[tuple[int, int, str]] = []
    for span in sorted(found, key=lambda s: (s[0], order[s[2]], -s[1])):
        if kept and span[0] < kept[-1][1]:
            if order[span[2]] < order[kept[-1][2]]:
                kept[-1] = span
        else:
            kept.append(span)
    return kept


def entities(text: str, seen: Collection[str] = SIGNS.keys()) -> list[tuple[int, int, str]]:
    """``start, end, kind`` of the entities in a text; where two overlap, the earlier kind counts.

    ``seen`` names the ``signs`` that occur in the text, if that is known.
    """
    found: list[tuple[int, int, str]] = []
    for kind, pattern in KINDS:
        if kind in seen:
            spans = ((m.start(), m.end()) for m in pattern.finditer(text))
            if kind == "card":
                spans = ((a, b) for a, b in spans if _valid_card(text[a:b]))
            elif kind == "iban":
                spans = ((a, a + len(valid)) for a, b in spans if (valid := _valid_iban(text[a:b])))
            found += [(a, b, kind) for a, b in spans]
    addresses = [text[a:b] for a, b, kind in found if kind == "email"]
    found += [(a, b, "person") for a, b in _named_by_context(text, addresses, seen)]
    kept = _without_overlaps(found)
    persons = [text[a:b] for a, b, kind in kept if kind == "person"]
    names = {n for p in persons for n in _NAME_PART.findall(p[_TITLED.match(p).end() :]) if len(n) > 1} - _NO_NAMES
    if not names:
        return kept
    # Other mentions, also in capitals or with a genitive s.
    forms = sorted(names | {n.upper() for n in names} | {n.capitalize() for n in names if n.isupper()}, key=len, reverse=True)
    # Chinese names stand between other letters.
    within = [f for f in forms if f[0] in _FAMILIES]
    mention = re.compile("|".join([*within, rf"(?<![^\W_])(?:{'|'.join(forms)})(?=s?(?![^\W_]))"]))
    free, at = [], 0
    for a, b in [*((a, b) for a, b, _ in kept), (len(text), len(text))]:
        free += [(m.start(), m.end(), "person") for m in mention.finditer(text, at, a)]
        at = b
    return sorted(kept + free)


def with_surrogates(docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``text`` with surrogates, and how many
    entities were replaced as ``n_<kind>``.

    Whole texts are read. Null text stays null, text without personal data
    is unchanged, repeated rows are returned as often as they occur and other
    columns are ignored.
    """
    kinds = [kind for kind, *_ in KINDS]
    schema = "text string, " + ", ".join(f"n_{kind} long" for kind in kinds)

    @F.pandas_udf(schema)
    def replace(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = functools.lru_cache(100_000)(functools.partial(surrogate, key=key))
        for batch in texts:
            rows = []
            for text, seen in zip(batch, signs(batch), strict=True):
                spans = entities(text or "", seen)
                parts, at = [], 0
                for start, end, kind in spans:
                    parts += [text[at:start], known(kind, text[start:end])]
                    at = end
                new = "".join([*parts, text[at:]]) if spans else text
                rows.append((new, *(sum(s[2] == kind for s in spans) for kind in kinds)))
            yield pd.DataFrame(rows, columns=["text", *(f"n_{kind}" for kind in kinds)])

    done = docs.select(docs[id_col].alias("doc_id"), replace(docs[text_col].cast("string")).alias("new"))
    return done.select("doc_id", "new.*")


def shared_surrogates(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """``kind, surrogate, originals``: surrogates that stand for more than one
    original in ``docs``. There should be none."""

    @F.pandas_udf("array<struct<kind:string,original:string,surrogate:string>>")
    def pairs(texts: pd.Series) -> pd.Series:
        found = [{(kind, t[a:b]) for a, b, kind in entities(t, seen)} for t, seen in zip(texts, signs(texts), strict=True)]
        return pd.Series([[{"kind": k, "original": o, "surrogate": surrogate(k, o, key)} for k, o in f] for f in found])

    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    each = docs.select(F.inline(pairs(text))).distinct()
    return each.groupBy("kind", "surrogate").agg(F.count(F.lit(1)).alias("originals")).where("originals > 1")
