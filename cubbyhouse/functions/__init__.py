"""Column expressions: ages, calendar periods, report formats and wildcard matching."""
