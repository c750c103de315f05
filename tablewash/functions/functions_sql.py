"""DuckDB SQL equivalents of the column functions, used in reference queries for job tests."""

_WHITESPACE = r"[ \t\n\x0B\f\r]"

# Maps each date regex to the formats to try, in priority order.
_DATE_FORMATS_BY_PATTERN = {
    r"\d{4}-\d\d?-\d\d?": ["%Y-%m-%d"],
    r"\d\d?-\d\d?-\d{4}": ["%d-%m-%Y"],
    r"\d\d?/\d\d?/\d{4}": ["%m/%d/%Y", "%d/%m/%Y"],
    r"[A-Za-z]+ \d\d? \d{4}": ["%b %d %Y", "%B %d %Y"],
    r"\d\d? [A-Za-z]+ \d{4}": ["%d %b %Y", "%d %B %Y"],
    r"\d{8}": ["%Y%m%d"],
}


def nan_to_null(number: str) -> str:
    return f"(CASE WHEN NOT isnan({number}) THEN {number} END)"


def finite_or_null(number: str) -> str:
    return f"(CASE WHEN isfinite({number}) THEN {number} END)"


def truncate_to_bigint(number: str) -> str:
    return f"try_cast(trunc({number}) AS BIGINT)"


def parse_number(text: str) -> str:
    pattern = rf"^{_WHITESPACE}*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?){_WHITESPACE}*$"
    return finite_or_null(f"try_cast(regexp_extract({text}, '{pattern}', 1) AS DOUBLE)")


def normalize_whitespace(text: str) -> str:
    return f"trim(regexp_replace({text}, '{_WHITESPACE}+', ' ', 'g'), ' ')"


def parse_date(text: str) -> str:
    cases = " ".join(
        f"WHEN regexp_full_match(t, '{pattern}') THEN try_strptime(t, {formats})::DATE"
        for pattern, formats in _DATE_FORMATS_BY_PATTERN.items()
    )
    return f"[d FOR d IN [CASE {cases} END FOR t IN [{normalize_whitespace(text)}]] IF year(d) >= 1][1]"


def to_iso_date(text: str) -> str:
    return f"coalesce({parse_date(text)}::VARCHAR, {text})"


def is_malformed_date(text: str) -> str:
    return rf"coalesce(NOT regexp_full_match({text}, '\d{{4}}-\d\d-\d\d'), false)"


def extract_digits(text: str) -> str:
    return rf"regexp_replace(coalesce({text}, ''), '\D', '', 'g')"


def normalize_phone(text: str) -> str:
    return f"right({extract_digits(text)}, 10)"


def is_invalid_phone(text: str) -> str:
    return rf"coalesce(NOT regexp_full_match({text}, '\d{{10}}'), false)"


def upper(text: str) -> str:
    """Uppercase text, expanding sharp s first because DuckDB maps characters one-to-one."""
    return f"upper(replace({text}, 'ß', 'SS'))"


def extract_amount(text: str, number_type: str = "DOUBLE") -> str:
    cleaned = rf"replace(regexp_replace({text}, '([A-Za-z])\.', '\1', 'g'), ',', '')"
    prefix = rf"regexp_extract({cleaned}, '(?s)^(.*?)\d*\.?\d+', 1)"
    number = rf"try_cast(regexp_extract({cleaned}, '\d*\.?\d+') AS {number_type})"
    return f"(CASE WHEN contains({prefix}, '-') THEN -{number} ELSE {number} END)"


def strip_to_amount(text: str) -> str:
    return f"try_cast(regexp_replace({text}, '[^0-9.]', '', 'g') AS DOUBLE)"


def is_missing_amount(text: str) -> str:
    return rf"coalesce(NOT regexp_matches({text}, '\d'), true)"


def convert_to_usd(amount: str, currency: str) -> str:
    rate = f"CASE {currency} WHEN 'INR' THEN 0.012 WHEN 'EUR' THEN 1.08 WHEN 'GBP' THEN 1.27 ELSE 1 END"
    return f"printf('%.2f', {nan_to_null(amount)} * ({rate})::DOUBLE)::DOUBLE"


def is_age_outlier(age: str) -> str:
    return f"coalesce({nan_to_null(age)} NOT BETWEEN 0 AND 120, false)"


def is_balance_outlier(balance: str) -> str:
    return f"coalesce({nan_to_null(balance)} > 9000, false)"


def is_unknown_customer(key: str) -> str:
    return f"NOT EXISTS (SELECT 1 FROM shop_customers parent WHERE parent.id = {key})"


def quality_score(defects: str, total: str) -> str:
    return f"(CASE WHEN {total} = 0 THEN 1 ELSE greatest(0, 1 - ({defects}) / ({total})) END)"


def union_all(*queries: str) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)
