"""Table operators: cleaning, lookup joins, versions, contracts and profiles."""
