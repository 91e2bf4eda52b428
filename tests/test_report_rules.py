"""Report and routine rules on small tables built by the tests, with odd rows."""

# Names, ids, amounts and dates in these rows are made up for the tests.

from decimal import Decimal

from salesmart.plans import loads, reports, routines
from tests.builders import dec, table, ts


def order(order_id, **kw):
    base = dict(order_id=order_id, order_date=ts(2013, 1, 1), due_date=ts(2013, 1, 10),
                status=5, ship_method_id=1, ship_method="GROUND", subtotal=dec("0"),
                tax_amount=dec("0"), freight=dec("0"), total_due=dec("0"),
                modified_at=ts(2013, 1, 1))
    base.update(kw)
    return base


def line(line_id, order_id, **kw):
    base = dict(order_id=order_id, line_id=line_id, product_id=1, special_offer_id=1,
                order_qty=1, unit_price=dec("1"), unit_discount=dec("0"),
                modified_at=ts(2013, 1, 1))
    base.update(kw)
    return base


def test_monthly_purchases_bounds_and_zero_counts(spark):
    rows = []
    for i, freight in enumerate(["499.99", "500", "2500", "2500.01"]):
        rows.append(dict(purchase_order_id=i, line_no=1, order_date=ts(2012, 3, 5),
                         ship_method_id=1, ship_method="cargo transport", freight=dec(freight),
                         product_id=1, order_qty=1, unit_price=dec("1"), line_total=dec("10"),
                         received_qty=dec("1"), rejected_qty=dec("100"), modified_at=ts(2012, 3, 5)))
    rows.append(dict(rows[1]))  # a re-sent copy counts once
    rows.append(dict(rows[1], line_no=2, order_date=ts(2013, 3, 5)))  # other year
    got = reports.report_monthly_purchases(table(spark, "purchase_lines", rows)).collect()
    assert [(r.month, r.line_value, r.received, r.rejected_lines) for r in got] == [
        (3, Decimal("20.0000"), Decimal("2.00"), 0)]


def test_search_products_parameters(spark):
    products = table(spark, "products", [
        dict(product_id=1, name="Cap", product_number="CA-1", weight=dec("5.00"),
             list_price=dec("1"), subcategory_id=10, units_in_stock=1, sell_start_date=ts(2010, 1, 1)),
        dict(product_id=2, name="Bike", product_number="BK-1", weight=None,
             list_price=dec("1"), subcategory_id=11, units_in_stock=1, sell_start_date=ts(2010, 1, 1)),
        dict(product_id=3, name="Orphan", product_number="OR-1", weight=dec("9.00"),
             list_price=dec("1"), subcategory_id=None, units_in_stock=1, sell_start_date=ts(2010, 1, 1)),
    ])
    classes = table(spark, "product_classes", [
        dict(subcategory_id=10, subcategory_name="Caps", category_id=1, category_name="Clothing"),
        dict(subcategory_id=11, subcategory_name="Road", category_id=2, category_name="Bikes")])
    loaded = loads.load_products_category(products, classes)
    weights = {r.product_id: r.weight for r in loaded.collect()}
    assert weights == {1: Decimal("5.00"), 2: Decimal("0.00")}
    assert routines.search_products(loaded).count() == 0
    assert [r.product_id for r in routines.search_products(loaded, "c").collect()] == [1]
    assert routines.search_products(loaded, None, 5).count() == 0
    assert [r.product_id for r in routines.search_products(loaded, None, 4.99).collect()] == [1]


def test_fast_shipments_truncated_mean(spark):
    headers = table(spark, "order_headers", [
        order(1, ship_date=ts(2013, 1, 8), customer_id=1),
        order(2, ship_date=ts(2013, 1, 9), customer_id=1),
        order(3, ship_date=ts(2013, 1, 9), customer_id=1),
        order(4, ship_date=None, customer_id=1)])
    people = table(spark, "people", [dict(person_id=1, person_type="IN", first_name="Ana",
                                          emails=[], modified_at=ts(2013, 1, 1))])
    assert reports.report_fast_shipments(headers, people).count() == 0
    faster = table(spark, "order_headers", [
        order(1, ship_date=ts(2013, 1, 3), customer_id=1),
        order(2, ship_date=ts(2013, 1, 9), customer_id=1),
        order(2, ship_date=ts(2013, 1, 2), customer_id=1, modified_at=ts(2012, 12, 1))])
    got = reports.report_fast_shipments(faster, people).collect()
    assert [(r.order_id, r.customer_name) for r in got] == [(1, "Ana ")]


def test_territory_share_counts_orders_without_territory(spark):
    headers = table(spark, "order_headers", [
        order(1, territory_name="North"), order(2, territory_name="South"),
        order(3, territory_name=None),
        order(3, territory_name="North", modified_at=ts(2012, 12, 1))])
    got = {r.territory_name: r.percent for r in reports.report_territory_share(headers).collect()}
    assert got == {"North": Decimal("33.33"), "South": Decimal("33.33")}


def test_prolific_authors_do_not_multiply_sales(spark):
    titles = table(spark, "titles", [
        dict(title_id="AA0001", title="Shared", type="x", author_ids=["A1", "A2"], pubdate=ts(2000, 1, 1)),
        dict(title_id="AA0002", title="One", type="x", author_ids=["A1"], pubdate=ts(2000, 1, 1)),
        dict(title_id="AA0003", title="Two", type="x", author_ids=["A2"], pubdate=ts(2000, 1, 1)),
        dict(title_id="AA0004", title="Solo", type="x", author_ids=["A3"], pubdate=ts(2000, 1, 1))])
    sale = dict(store_id="1", ord_num="o1", title_id="AA0001", ord_date=ts(2013, 1, 1), qty=20)
    sales = table(spark, "book_sales", [
        sale, dict(sale),  # the repeated row counts once
        dict(sale, ord_num="o2", title_id="aa0002 ", qty=31),
        dict(sale, ord_num="o3", title_id="AA0004", qty=99)])
    got = reports.report_prolific_author_titles(titles, sales).collect()
    assert [(r.title, r.quantity) for r in got] == [("One", 31)]


def test_large_discounts_strict_margin(spark):
    headers = table(spark, "order_headers", [
        order(1, customer_id=1, subtotal=dec("1000")),
        order(2, customer_id=1, subtotal=dec("999.99")),
        order(3, customer_id=1, subtotal=dec("0"))])
    lines = table(spark, "order_lines", [
        line(1, 1, unit_price=dec("3000"), order_qty=1),
        line(2, 2, unit_price=dec("1500"), order_qty=2),
        line(3, 2, unit_price=dec("1500"), order_qty=2, modified_at=ts(2013, 1, 1))])
    people = table(spark, "people", [dict(person_id=1, person_type="IN", first_name="Ana",
                                          last_name="Kos", emails=[], modified_at=ts(2013, 1, 1))])
    got = reports.report_large_discounts(lines, headers, people).collect()
    assert [r.order_id for r in got] == [2]


def test_carrier_leaders_needs_lines(spark):
    headers = table(spark, "order_headers", [order(1), order(2)])
    empty = table(spark, "order_lines", [])
    assert reports.report_carrier_leaders(headers, empty).count() == 0
    lines = table(spark, "order_lines", [line(1, 2, order_qty=5)])
    headers = table(spark, "order_headers", [
        order(1, ship_method_id=2, ship_method="B"), order(2, ship_method_id=1, ship_method="A"),
        order(3, ship_method_id=2, ship_method="B")])
    row = reports.report_carrier_leaders(headers, lines).collect()[0]
    assert (row.orders_carrier, row.orders, row.units_carrier, row.units, row.verdict) == (
        "B", 2, "A", 5, "Vise kompanija")


def test_order_summary_labels_and_missing_lines(spark):
    orders = table(spark, "order_headers", [order(1, customer_id=1, ship_city="Split"),
                                            order(2, customer_id=1, credit_card_id=9)])
    people = table(spark, "people", [dict(person_id=1, person_type="IN", first_name="Ana",
                                          emails=[], modified_at=ts(2013, 1, 1))])
    offers = table(spark, "offers", [dict(offer_id=1, product_id=1, description="No Discount",
                                          discount_pct=dec("0"), start_date=ts(2011, 1, 1))])
    lines = table(spark, "order_lines", [
        line(1, 1, unit_price=dec("1.2345"), order_qty=3, unit_discount=dec("0.1234")),
        line(2, 1, unit_discount=None)])
    shipping = loads.load_orders_shipping(orders, people)
    mart_lines = loads.seller_lines(lines, offers)
    got = routines.order_summary(shipping, mart_lines, 1).collect()
    assert [(r.customer_name, r.ship_city, r.discounted_total, r.card_label) for r in got] == [
        ("Ana ", "Split", Decimal("3.2465"), "Nije placeno karticom")]
    assert routines.order_summary(shipping, mart_lines, 2).count() == 0
    assert routines.order_summary(shipping, mart_lines, 99).count() == 0


def test_patch_title_keeps_unset_fields(spark):
    titles = loads.load_titles(table(spark, "titles", [
        dict(title_id="BU2075", title="T", type="popular_comp", price=dec("9"), pub_id="1",
             pub_name=None, pub_city="Zagreb", author_ids=[], pubdate=ts(2000, 1, 1))]))
    patched = routines.patch_title(titles, "BU2075", type="business", price=Decimal("3"))
    row = patched.collect()[0]
    assert (row.title, row.type, row.price, row.pub_name, row.pub_city) == (
        "T", "business", Decimal("3.0000"), "nepoznat izdavac", "Zagreb")
    again = routines.patch_title(patched, "BU2075", type="business", price=Decimal("3"))
    assert again.collect() == patched.collect()
    assert routines.patch_title(titles, "XX0000", type="x").collect() == titles.collect()


def test_tenured_headcount_counts_open_assignments(spark):
    dep = lambda name, end: {"department": name, "start_date": ts(2000, 1, 1), "end_date": end}
    people = table(spark, "people", [
        dict(person_id=1, person_type="EM", first_name="A", emails=[], hire_date=ts(2004, 12, 31),
             departments=[dep("Sales", None), dep("Tool", ts(2006, 1, 1))], modified_at=ts(2014, 1, 1)),
        dict(person_id=2, person_type="EM", first_name="B", emails=[], hire_date=ts(2005, 1, 1),
             departments=[dep("Sales", None)], modified_at=ts(2014, 1, 1)),
        dict(person_id=3, person_type="IN", first_name="C", emails=[], modified_at=ts(2014, 1, 1))])
    got = reports.report_tenured_headcount(people).collect()
    assert [(r.department, r.employees) for r in got] == [("Sales", 1)]
