-- Every brewery of a state is in one of the summary's ten categories.
SELECT * FROM summary
WHERE total_breweries != micro_breweries + nano_breweries + regional_breweries + brewpub_breweries
    + large_breweries + planning_breweries + bar_breweries + contract_breweries
    + proprietor_breweries + closed_breweries
