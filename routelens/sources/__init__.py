"""Readers and writers. Every swap reader returns the same columns, with the chain as `chain_id`."""
