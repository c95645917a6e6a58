"""Table operators: staging, conforming, the star schema, reports, checks and models."""
