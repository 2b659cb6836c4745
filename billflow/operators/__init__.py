"""DataFrame operators: billing models, balance, checks, profiles, forecast, hierarchies."""
