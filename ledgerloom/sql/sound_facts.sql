-- What a load into an empty warehouse stores.
SELECT * FROM $agreed_figures WHERE ticker IN (SELECT ticker FROM $sound_companies)
