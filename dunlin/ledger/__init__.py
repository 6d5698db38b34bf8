"""Business rules for applying change requests to invoices, contacts and promises."""
