"""Column expressions using built-in functions that behave the same with ANSI mode on or off."""
