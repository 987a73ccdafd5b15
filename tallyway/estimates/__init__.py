"""Statistical models for estimating unobserved traffic."""
