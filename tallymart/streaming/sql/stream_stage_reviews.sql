SELECT DISTINCT * FROM staged_reviews
