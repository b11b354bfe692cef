"""Models trained on historical tenders. Each is fitted on one DataFrame and applied to another."""
