"""The warehouse's business rules as lazy DataFrame plans. This package does not write tables."""
