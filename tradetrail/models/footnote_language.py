"""Vocabulary and seed examples for classifying price footnotes, written for this library."""

# Maps each canonical token to a regex for its lower-case synonyms. Patterns are applied in order,
# so "canadian dollar" is matched as foreign currency before the generic dollar pattern runs.
SYNONYM_PATTERNS = {
    "foreignmoney": (
        "(?:canadian|australian|hong kong|singapore|new zealand|taiwan) dollars?|euros?|yen|yuan"
        "|pounds?|sterling|pence|francs?|kron(?:a|e|er|or)|renminbi|rupees?|pesos?|reais|rand"
        "|shekels?|korean won|eur|gbp|jpy|cad|aud|chf|cny|hkd|sek|(?:foreign|local) currency"
    ),
    "homemoney": "(?:u s |us |united states |american )?dollars?|usd",
    "payment": "consideration|payments?|money|cash|costs?|charge|paid|pay|paying|payable",
    "total": "totals?|aggregate|sum|combined|overall|gross|lump",
    "whole": "whole|entire|all|full",
    "several": "several|multiple|various|numerous|series|many|separate|different",
    "deal": "trades|transactions|lots|executions|orders|fills",
    "range": "ranges?|ranged|ranging|varied|varying",
    "average": "averaged?|mean|vwap|blended",
    "award": "awards?|awarded|grants?|granted|gifts?|gifted|donated|donation|free",
    "convert": "convert|converted|conversion|translated|translation",
}

NEGATIONS = "no|not|without|nothing|never|nor|rather than|instead of"

# Domain stop words, common to footnotes of every class.
STOP_WORDS = (
    "price share shares stock common securities reporting person reported issuer number column"
    " shown figure sale sold purchase purchased transaction represents reflects"
).split()

# A footnote that matches keyphrases of exactly one class is weakly labelled with that class.
CLASS_KEYPHRASES = {
    "average_price": (
        "weighted average",
        "average price",
        "prices ranging",
        "multiple trades",
    ),
    "total_proceeds": ("total proceeds", "aggregate amount", "aggregate consideration"),
    "foreign_currency": ("foreign currency", "exchange rate"),
    "no_payment": ("no consideration", "without consideration", "bona fide gift"),
    "other": ("trading plan", "trust", "spouse", "disclaims", "withholding"),
}

SEED_EXAMPLES = {
    "average_price": (
        "The price reported is a weighted average price.",
        "These were sold in multiple transactions at prices ranging from $1 to $2, inclusive.",
        "Executed in multiple trades between a low of $1 and a high of $2.",
        "Volume-weighted average of the day's executions.",
        "Average cost per share of several purchases.",
        "Actual prices ranged between $1 and $2.",
        "The shares sold at each separate price in the range will be provided on request.",
        "Average price; the highest was $2 and the lowest $1.",
    ),
    "total_proceeds": (
        "Represents the total proceeds of the sale.",
        "The amount is the aggregate purchase price for all shares, and not a price per share.",
        "Total consideration received for the whole block.",
        "Gross proceeds rather than a per share amount.",
        "The aggregate value of the entire position.",
        "A lump sum was paid for all of the securities together.",
        "Total amount of the transaction; no per unit price was set.",
        "Net proceeds received for the full block after commissions.",
    ),
    "foreign_currency": (
        "The price is stated in euros.",
        "Denominated in Canadian dollars.",
        "Converted from pounds sterling into U.S. dollars at the exchange rate of that day.",
        "The shares were traded on a foreign exchange in local currency.",
        "Quoted in yen, not in U.S. dollars.",
        "Translated from Swiss francs at the closing spot rate.",
        "Expressed in the currency of the home market and not converted into dollars.",
        "The trade settled in another currency.",
    ),
    "no_payment": (
        "The shares were granted for no consideration.",
        "A bona fide gift, without payment.",
        "Restricted stock awarded under the equity incentive plan at no cost.",
        "The reporting person did not pay for the shares.",
        "Donated to a charity; nothing was received in return.",
        "Issued free of charge as compensation for service as a director.",
        "Received by inheritance, and no price was paid.",
        "Annual grant of units, which vest over three years.",
    ),
    "other": (
        "Sold under a Rule 10b5-1 trading plan adopted earlier.",
        "Withheld by the issuer to satisfy tax withholding obligations on vesting.",
        "Surrendered in payment of taxes or of the exercise price.",
        "Held by a family trust, of which the reporting person's spouse is trustee.",
        "The reporting person disclaims beneficial ownership of all such shares.",
        "All amounts are stated, quoted and expressed in U.S. dollars.",
        "The closing price per share on the stock exchange on that day.",
        "Acquired through dividend reinvestment or the employee purchase plan.",
        "The price does not include fees or commissions.",
        "This amendment corrects the total in the original filing.",
    ),
}
