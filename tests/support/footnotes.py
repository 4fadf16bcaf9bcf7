"""Synthetic price footnotes for tests, held out from the model's training sentences."""

UNSEEN_FOOTNOTES = {
    "average_price": [
        "This is the mean of many fills during the morning session.",
        "The broker sold the position in numerous lots, at between $14.10 and $14.85.",
        "VWAP for the day.",
        "Individual executions varied from $3.02 to $3.40.",
        "A blended figure covering a series of open-market orders.",
        "Price is the average of that afternoon's trades.",
        "Details of each trade within the range are available from the company upon request.",
    ],
    "total_proceeds": [
        "The figure is the sum received for the entire sale, not per share.",
        "Column 4 gives the overall amount for the block instead of a unit price.",
        "What the buyer paid in aggregate for the whole stake.",
        "Combined proceeds of the disposal.",
        "This is the gross value of the full holding.",
        "Isn't a per-share number: it is the total received.",
    ],
    "foreign_currency": [
        "Bought in Frankfurt and priced in EUR.",
        "The dealing price was 412 pence.",
        "Amounts are in Hong Kong dollars.",
        "Originally in Swedish kronor, converted at the rate on the trade date.",
        "Not expressed in US dollars but in the currency of the listing country.",
        "The consideration was settled in Indian rupees.",
    ],
    "no_payment": [
        "The holder paid nothing for these units.",
        "Gifted to the filer's niece.",
        "No cash was exchanged.",
        "A performance award under the long-term incentive programme.",
        "Transferred without any consideration.",
        "The director didn't pay anything; the shares are part of annual compensation.",
    ],
    "other": [
        "The price is in U.S. dollars.",
        "Price stated in USD.",
        "Shares withheld to cover taxes.",
        "Includes shares held in a retirement account.",
        "The filer is a general partner of the fund.",
        "Filed late because of an administrative oversight.",
        "The offering price set by the underwriters.",
        "See the remarks.",
    ],
}
