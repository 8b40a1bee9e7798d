"""A made-up quote API for the tests: every symbol answers with the same body."""


def fixed_quote(symbol):
    return 200, '{"c": 10.0, "h": 11.0, "l": 9.0, "o": 9.5}', None
