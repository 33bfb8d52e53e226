"""Replaces personal data by keyed surrogates of the same type and format.

Every distinct entity of the corpus gets one surrogate, so mentions of one
entity still agree and different entities still differ.  A surrogate keeps the
form of what it stands for: digits, letters and separators stay in place, card
numbers keep their check digit, names keep gender, script and case.  Surrogates
are drawn with a secret key; those that two entities draw, or that equal real
data, are drawn again.
"""

from __future__ import annotations

import functools
import hmac
import json
import operator
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.workspace import materialize

#: Forms of address before a name, by the gender they tell.
TITLES = {
    "m": ("Mr", "Mister", "Sir", "Herr", "Herrn", "Monsieur", "Señor", "Sr", "господин"),
    "f": ("Mrs", "Ms", "Miss", "Madam", "Frau", "Madame", "Mme", "Mademoiselle", "Señora", "Señorita", "Sra", "госпожа"),
}
GENDER = {title.lower(): gender for gender, titles in TITLES.items() for title in titles}
#: Given names by gender and script.
GIVEN = {
    "mlatin": "Adam Bruno Carl David Emil Felix Georg Hugo Ivan Jonas Karl Leo Martin Noah Oskar Paul Robin Simon Thomas Victor".split(),
    "flatin": "Alma Beate Clara Diana Emma Flora Greta Helen Irene Julia Karin Laura Maria Nora Olivia Paula Rosa Sofia Tessa Vera".split(),
    "mcyrillic": "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Максим Олег".split(),
    "fcyrillic": "Алла Вера Галина Дарья Елена Жанна Ирина Ксения Мария Ольга".split(),
}
#: Syllables of surnames by script.
SYLLABLES = {
    "latin": "ba be bo da de do fa fe ga go ha ka ke ko la le lo ma me mo na ne no ra re ro sa se so ta te to va ve vo".split(),
    "cyrillic": "ба бе бо ва ве во га го да де до ка ко ла ле ло ма ме мо на не но ра ре ро са се со та те то".split(),
}
#: Attempts that keep the length of a value; later ones draw longer values, so that a form with few or no free ones is left.
SAME_LENGTH = 4
#: Small words inside surnames; they stay.
PARTICLES = "van von der den de di da del la le ten ter bin al".split()
NAME = r"[^\W\d_]+(?:[-'’](?!s\b)[^\W\d_]+)*"
CAPITAL = r"(?=[^\W\d_a-zа-я])"
IP = r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)"
ENTITY = re.compile(
    r"(?<![\w.+-])[.+-]*+(?P<email>\w[\w.+-]*+@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,}\b)"
    rf"|(?P<ip>(?<![\w.]){IP})"
    r"|(?P<phone>(?<![\w+])\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\w)"
    rf"|(?<![\w+])\+\d{{1,3}}[ .-]?(?:\(\d{{1,4}}\)[ .-]?)?\d{{2,4}}(?:(?![ .-]{IP})[ .-]?\d{{2,4}}){{1,4}}(?!\w)"
    r"|(?<!\w)\(\d{3}\) ?\d{3}-\d{4}(?!\w)|(?<![\w.-])(?:1-)?\d{3}-\d{3}-\d{4}(?![\w-]|\.\d)|(?<![\w.-])\d{3}\.\d{3}\.\d{4}(?![\w-]|\.\d))"
    r"|(?P<iban>\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b)"
    r"|(?P<card>(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w]|[.-]\d))"
    r"|(?P<ssn>(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-]))"
    r"|(?P<key>\b(?:AKIA|ASIA)[A-Z0-9]{16}\b)"
    r"|(?:\b(?:[Pp]assword|PASSWORD|[Pp]asswd|PASSWD|pwd|PWD|[Ss]ecret|SECRET|[Tt]oken|TOKEN|[Aa]pi_?[Kk]ey|API_?KEY)\b[\"']?\s*[=:]\s*[\"']?)(?P<secret>(?=[^\s\"',;]*[^\W_])[^\s\"',;]{6,})"
    r"|(?P<hex>\b(?=[a-f]*\d)(?=\d*[a-f])[0-9a-f]{32,64}\b)"
    rf"|\b(?P<title>{'|'.join(t for titles in TITLES.values() for t in titles)})\b\.? (?P<name>(?:{CAPITAL}[^\W\d_]\. ?|{CAPITAL}{NAME} |(?:{'|'.join(PARTICLES)}) ){{0,4}}{CAPITAL}{NAME})"
)
WORD = re.compile(NAME)
#: Parts of every form of address and every name of a secret; texts with neither these nor digits nor "@" have no entities.
SIGNS = ("Mr", "Ms", "Miss", "Mister", "Madam", "Mademoiselle", "Mme", "Monsieur", "Sir", "Sr", "Herr", "Frau", "Señor", "господин", "госпожа")
SECRET_SIGNS = ("assw", "pwd", "ecret", "oken", "pi_key", "pikey", "piKey", "pi_Key")


def may_have_entities(text: Column) -> Column:
    """A cheap test that Spark makes before Python reads a text."""
    signs = [*SIGNS, *SECRET_SIGNS, *map(str.upper, SECRET_SIGNS)]
    return F.coalesce(functools.reduce(operator.or_, (F.contains(text, F.lit(s)) for s in signs), text.rlike("[0-9@]")), F.lit(False))


def script(word: str) -> str:
    return "cyrillic" if "\u0400" <= word[0] <= "\u04ff" else "latin"


def entities(text: str) -> list[tuple[int, int, str, str]]:
    """(start, end, kind, value) of each entity in order; the names of a person are entities of their own.

    Value is what all mentions share: addresses and names do not mind case, numbers do not mind separators.
    """
    found, titled = [], []
    for match in ENTITY.finditer(text):
        kind = match.lastgroup
        if kind == "name":
            titled.append((GENDER[match["title"].lower()], [w for w in WORD.finditer(text, *match.span("name")) if w[0] not in PARTICLES]))
            continue
        value = match[kind]
        value = value.lower() if kind in ("email", "hex") else re.sub(r"\D", "", value) if kind in ("phone", "card", "ssn") else value.replace(" ", "") if kind == "iban" else value
        found.append((*match.span(kind), kind, value))
    return sorted(found + _names(text, titled, found)) if titled else found


def _names(text: str, titled: list[tuple[str, list[re.Match]]], others: list[tuple[int, int, str, str]]) -> list[tuple[int, int, str, str]]:
    """Names after a title and all other mentions of these people, outside of `others`.

    A word that the text also has in lower case ("You" after "Miss") is a name
    only after a title.  An initial stands for the given name that the text has
    for it, if any.
    """
    words = list(WORD.finditer(text))
    plain = {w[0] for w in words if w[0].islower()} | GENDER.keys()
    people, family, given = list(titled), {}, {}
    for gender, names in titled:
        for known, word in [(given, w[0].lower()) for w in names[:-1]] + [(family, names[-1][0].lower())]:
            if len(word) > 1 and word not in plain:
                known.setdefault(word, gender)
    taken = {w.start() for _, names in titled for w in names} | {w.start() for w in _inside(words, others)}
    initials = {(names[-1][0].lower(), w[0].lower()) for _, names in titled for w in names[:-1] if len(w[0]) == 1}
    for i, word in enumerate(words):
        name, first = word[0].lower(), i
        if word.start() in taken or word[0][0].islower() or name not in family:
            continue
        while first and i - first < 3 and _leads(text, words[first - 1], words[first], plain) and words[first - 1].start() not in taken:
            first -= 1
        people.append((family[name], words[first : i + 1]))
        given |= {w: family[name] for w in (w[0].lower() for w in words[first:i]) if (name, w[0]) in initials and len(w) > 1 and w not in given}
    full = {(names[-1][0].lower(), w[0][0].lower()): (given.get(w[0].lower(), gender), w[0].lower()) for gender, names in people for w in names[:-1] if len(w[0]) > 1}
    roles = {w.start(): (w, given[w[0].lower()], w[0].lower()) for w in words if w[0].lower() in given and not w[0][0].islower() and w.start() not in taken}
    for gender, names in people:
        for w in names[:-1]:
            name = w[0].lower()
            roles[w.start()] = (w, *(full.get((names[-1][0].lower(), name), (gender, name)) if len(name) == 1 else (given.get(name, gender), name)))
        roles[names[-1].start()] = (names[-1], "surname", names[-1][0].lower())
    return [(*w.span(), f"{role} {script(value)}", value) for w, role, value in roles.values()]


def _inside(words: list[re.Match], spans: list[tuple[int, int, str, str]]) -> Iterator[re.Match]:
    """The words that lie in one of the spans; both are in order."""
    at = 0
    for word in words:
        while at < len(spans) and spans[at][1] <= word.start():
            at += 1
        if at < len(spans) and spans[at][0] < word.end():
            yield word


def _leads(text: str, word: re.Match, following: re.Match, plain: set[str]) -> bool:
    """Whether a word before a name belongs to it: a capitalised one that the text has in no other use, or an initial."""
    between = text[word.end() : following.start()]
    return not word[0][0].islower() and (between == " " and word[0].lower() not in plain or len(word[0]) == 1 and between in (".", ". "))


class Draws:
    """An endless row of numbers that depends on a key, an entity and an attempt."""

    def __init__(self, key: bytes, *of: object):
        self._key, self._of, self._turn, self._left = key, repr(of).encode(), 0, 0

    def below(self, n: int) -> int:
        if self._left < 1 << 64:
            self._left = int.from_bytes(hmac.digest(self._key, self._of + b"#%d" % self._turn, "sha256"))
            self._turn += 1
        self._left, drawn = divmod(self._left, n)
        return drawn


def _same_form(value: str, draws: Draws, keep: int = 0, more: int = 0) -> str:
    """Other digits for digits and other letters for letters, hexadecimal ones if all are; the first `keep` characters stay, `more` digits follow."""
    letters = "abcdef" if re.fullmatch(r"[0-9a-fA-F]+", value) else "abcdefghijklmnopqrstuvwxyz"
    drawn = [str(draws.below(10)) if c.isdigit() else letters[draws.below(len(letters))] if c.isalpha() else c for c in value[keep:]]
    same = value[:keep] + "".join(d.upper() if c.isupper() else d for c, d in zip(value[keep:], drawn, strict=True))
    return same + "".join(str(draws.below(10)) for _ in range(more))


def _check_digit(digits: str) -> str:
    """Luhn check digit of a number without one."""
    total = sum(sum(divmod(int(d) * 2, 10)) if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def surrogate(kind: str, value: str, key: bytes, attempt: int = 0) -> str:
    """The surrogate value that an attempt draws; later attempts draw longer ones, so there are always more."""
    draws, more = Draws(key, kind, value, attempt), max(0, attempt + 1 - SAME_LENGTH)
    role, _, letters = kind.partition(" ")
    if role in ("m", "f"):
        names = GIVEN[role + letters]
        return "-".join(names[draws.below(len(names))] for _ in range(1 + (attempt + 1) // 2)).lower()
    if role == "surname":
        return "".join(SYLLABLES[letters][draws.below(len(SYLLABLES[letters]))] for _ in range(3 + attempt))
    if kind == "email":
        name, _, domain = value.partition("@")
        host, _, top = domain.rpartition(".")
        return f"{_same_form(name, draws, more=more)}@{_same_form(host, Draws(key, 'host', host))}.{top}"
    if kind == "ip":
        if more:  # an address cannot grow, but its parts can
            return ".".join(str(1 + draws.below(254)) for _ in range(4))
        low = {1: 1, 2: 10, 3: 100}
        return ".".join(str(low[len(p)] + draws.below({1: 9, 2: 90, 3: 155}[len(p)])) for p in value.split("."))
    if kind == "card":
        drawn = _same_form(value, draws, keep=1, more=more)
        return drawn[:-1] + _check_digit(drawn[:-1]) if value[-1] == _check_digit(value[:-1]) else drawn
    drawn = _same_form(value, draws, keep={"phone": 1, "key": 4, "iban": 2}.get(kind, 0), more=more)
    return drawn[:2] + _iban_digits(drawn) + drawn[4:] if kind == "iban" and value[2:4] == _iban_digits(value) else drawn


def _iban_digits(value: str) -> str:
    """The two check digits of an account number: with them, the whole leaves 1 when divided by 97."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in value[4:] + value[:2] + '00')) % 97:02}"


def written_like(mention: str, value: str, kind: str) -> str:
    """The surrogate in the separators and the case of the mention that it replaces."""
    if kind in ("phone", "card", "ssn", "iban"):
        characters = iter(value)
        return "".join([*(next(characters) if c.isalnum() else c for c in mention), *characters])
    if " " in kind and len(mention) == 1:
        return value[0].upper()
    if kind in ("email", "hex") or " " in kind:
        return value.upper() if len(mention) > 1 and mention.isupper() else value.title() if " " in kind else value
    return value


def assign_surrogates(found: DataFrame, key: bytes) -> DataFrame:
    """One `surrogate` for each distinct (kind, value), all different within a kind and none equal to a real value."""

    @F.pandas_udf("string")
    def draw(kinds: pd.Series, values: pd.Series, attempts: pd.Series) -> pd.Series:
        return pd.Series([surrogate(k, v, key, a) for k, v, a in zip(kinds, values, attempts, strict=True)])

    real = found.select("kind", F.col("value").alias("surrogate"), F.lit(True).alias("real")).distinct()
    table = found.select("kind", "value", F.lit(0).alias("attempt"), F.lit(False).alias("settled")).distinct()
    first = Window.partitionBy("kind", "surrogate").orderBy(F.desc("settled"), "value")
    while True:
        drawn = table.withColumn("surrogate", draw("kind", "value", "attempt")).join(real, ["kind", "surrogate"], "left")
        table = materialize(drawn.withColumn("settled", (F.row_number().over(first) == 1) & F.col("real").isNull()).drop("real"))
        if table.where("NOT settled").isEmpty():
            return table.select("kind", "value", "surrogate")
        table = table.select("kind", "value", (F.col("attempt") + (~F.col("settled")).cast("int")).alias("attempt"), "settled")


def replace(text: str, surrogates: dict[tuple[str, str], str]) -> str:
    parts, at = [], 0
    for start, end, kind, value in entities(text):
        parts += [text[at:start], written_like(text[start:end], surrogates[kind, value], kind)]
        at = end
    return "".join([*parts, text[at:]])


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """`docs` with surrogates in `text`, and `n_chars`, where there is one, counted anew; other columns and texts stay as they are.

    NULL and empty texts stay, repeated rows are changed alike, an empty table
    stays empty.  Only texts with a sign of personal data are shuffled.
    """
    columns = docs.columns
    signed = may_have_entities(F.col("text"))
    marked = docs.where(signed).withColumns({"__text_a": F.xxhash64("text"), "__text_b": F.hash("text")})

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(a, b, *e) for a, b, text in batch.itertuples(index=False) for e in {e[2:] for e in entities(text)}]
            yield pd.DataFrame(rows, columns=["__text_a", "__text_b", "kind", "value"])

    found = materialize(marked.select("__text_a", "__text_b", "text").mapInPandas(find, "__text_a long, __text_b int, kind string, value string").distinct())
    of_text = found.join(assign_surrogates(found, key), ["kind", "value"]).groupBy("__text_a", "__text_b").agg(F.to_json(F.collect_list(F.array("kind", "value", "surrogate"))).alias("__surrogates"))

    @F.pandas_udf("string")
    def replaced(texts: pd.Series, surrogates: pd.Series) -> pd.Series:
        return pd.Series([replace(t, {(k, v): s for k, v, s in json.loads(found)}) if found else t for t, found in zip(texts, surrogates, strict=True)])

    changed = marked.join(of_text, ["__text_a", "__text_b"], "left").withColumn("text", replaced("text", "__surrogates"))
    if "n_chars" in columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return docs.where(~signed).unionByName(changed.select(columns))
