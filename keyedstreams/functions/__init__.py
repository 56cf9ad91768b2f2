"""Column expressions: payload codecs, time parsing and record rendering."""
