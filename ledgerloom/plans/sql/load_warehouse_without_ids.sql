SELECT ticker, statement_type, line_item, period, value FROM $sound_facts
