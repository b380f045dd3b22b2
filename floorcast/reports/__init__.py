"""Read-only reports for bidders, analysts and collector operators."""
