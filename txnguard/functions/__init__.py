"""Column-level building blocks: cleaning, rule predicates, JSON codecs and hashing draws."""
