"""Models trained on historical invoices. Each is fitted on rows before a cutoff date and applied to the rest."""
