"""DataFrame transformations: extraction, cleaning, outcomes, pricing and reports."""
