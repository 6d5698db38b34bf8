"""Jobs that evaluate stored predictions against actual outcomes."""
