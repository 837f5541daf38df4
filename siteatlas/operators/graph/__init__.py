"""Graph algorithms on a DataFrame of (`src`, `dst`) edges. Each iteration materializes its result to storage."""
