"""Eight synthetic service lines for tests with manually calculated expected results."""

from tests.building import make_service_line

_COLUMNS = (
    "npi|first_name|last_name|entity_code|city|provider_type|hcpcs_code|hcpcs_drug_ind|"
    "place_of_service|total_services|avg_submitted_charge|avg_allowed_amount|avg_payment_amount"
)
_ROWS = """\
1|Ana|Reed|I|Alton|Cardiology|00001|N|O|1,200|$150.00|$90.00|$70.00
1|Ana|Reed|I|Alton|Cardiology|00001|N|F|10.5|$200.00|$60.00|$48.005
2||Acme Lab|O|Alton|Clinical Laboratory|00002|N|O|100|$1,234.56|$500.00|$400.00
3||Beta Lab|O|Byron|Clinical Laboratory|00002|N|O|200|$180.00|$250.00|$200.00
4|Kim|Ito|I|Byron|Neuropsychiatry|J0003|Y|O|20|$10.00|$11.00|$8.80
4|Kim|Ito|I|Byron|Neuropsychiatry|00001|N|F|15|$100.00|$50.00|$0.00
5|Lee|Park|X|Byron|Cardiac Surgery|00004|N|F|2.495|$99,999.99|$25,000.00|$20,000.00
6|Sam|Cole|I|Alton| Dermatology|00001|N|O|12|$100.00|$80.00|$60.00
"""

LINES = [
    make_service_line(**dict(zip(_COLUMNS.split("|"), row.split("|"))))
    for row in _ROWS.splitlines()
]
