"""Financial analysis of the stored facts: ratios, growth, sector comparisons and history."""
